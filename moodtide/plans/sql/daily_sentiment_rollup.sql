-- Hourly, daily and overall mean of valid scores as one rolled-up table.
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
), t AS (
    SELECT make_timestamp(us - us % 3600000000) AS hour, make_timestamp(us - us % 86400000000) AS day, score FROM valid
)
SELECT 'hour' AS level, hour AS period_start, count(*) AS n, sum(CAST(score AS DECIMAL(38,18)))::DOUBLE / count(*) AS mean FROM t GROUP BY hour
UNION ALL
SELECT 'day', day, count(*), sum(CAST(score AS DECIMAL(38,18)))::DOUBLE / count(*) FROM t GROUP BY day
UNION ALL
SELECT 'all', NULL, count(*), sum(CAST(score AS DECIMAL(38,18)))::DOUBLE / count(*) FROM t
