-- sampled sliding mean of valid scores over windows of 2 s sliding by 10 s, aligned to the epoch.
WITH decoded AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS txt
    FROM score_records
), trimmed AS (
    SELECT *, regexp_replace(txt, '^\s+|\s+$', '', 'g') AS t FROM decoded
), parsed AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN txt IS NULL THEN 'not_utf8'
                WHEN NOT (regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          OR regexp_full_match(lower(t), '[+-]?(nan|infinity)')) THEN 'not_a_number'
                WHEN regexp_full_match(lower(t), '[+-]?(nan|infinity)')
                     OR try_cast(t AS DOUBLE) IS NULL
                     OR try_cast(t AS DOUBLE) < 0 OR try_cast(t AS DOUBLE) > 1 THEN 'out_of_range'
           END AS reason,
           try_cast(t AS DOUBLE) AS num
    FROM trimmed
), scores AS (
    SELECT "partition", "offset", "timestamp", value, reason,
           CASE WHEN reason IS NULL THEN num END AS score,
           epoch_us("timestamp") AS us
    FROM parsed
), valid AS (
    SELECT us, score FROM scores WHERE reason IS NULL
), windows AS (
    SELECT us - (us % 10000000 + 10000000) % 10000000 AS ws, score FROM valid WHERE (us % 10000000 + 10000000) % 10000000 < 2000000
), agg AS (
    SELECT ws, count(*) AS n, sum(CAST(score AS DECIMAL(38,18)))::DOUBLE AS score_sum FROM windows GROUP BY ws
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end, n, score_sum, score_sum / n AS mean FROM agg
