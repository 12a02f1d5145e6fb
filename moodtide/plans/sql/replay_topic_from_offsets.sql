-- Sentiment records at or after each partition's first offset timed at or after 2025-06-03.
WITH s AS (
    SELECT "partition", min("offset") AS start_offset FROM score_records
    WHERE epoch_us("timestamp") >= epoch_us(TIMESTAMPTZ '2025-06-03 00:00:00+00') GROUP BY "partition"
)
SELECT r."partition", r."offset", make_timestamp(epoch_us(r."timestamp")) AS "timestamp", r.value
FROM score_records r JOIN s ON r."partition" = s."partition" WHERE r."offset" >= s.start_offset
