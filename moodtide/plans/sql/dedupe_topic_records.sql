-- The tweet topic with one row per (topic, partition, offset).
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value(make_timestamp(epoch_us("timestamp"))) AS "timestamp"
FROM tweet_records GROUP BY topic, "partition", "offset"
