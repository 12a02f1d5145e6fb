-- One row per status id with its earliest arrival and number of deliveries.
SELECT post_id, any_value(make_timestamp(epoch_us(ts))) AS ts, make_timestamp(min(epoch_us(arrived_at))) AS arrived_at,
       any_value(lang) AS lang, any_value(author_id) AS author_id, any_value(text) AS text, count(*) AS deliveries
FROM posts GROUP BY post_id
