-- Every status reduced to its id, time and text.
SELECT post_id, make_timestamp(epoch_us(ts)) AS ts, text FROM posts
