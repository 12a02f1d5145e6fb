-- Rows, distinct offsets, replays, offset range and holes per topic and partition.
WITH r AS (
    SELECT topic, "partition", "offset" FROM tweet_records
    UNION ALL
    SELECT topic, "partition", "offset" FROM score_records
)
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       count(*) - count(DISTINCT "offset") AS replayed, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM r GROUP BY topic, "partition"
