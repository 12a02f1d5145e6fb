-- Posts whose language tag is exactly 'en'.
SELECT post_id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrived_at)) AS arrived_at, lang, author_id, text
FROM posts WHERE lang = 'en'
