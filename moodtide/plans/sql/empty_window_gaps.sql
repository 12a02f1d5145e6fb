-- Runs of empty minutes between the first and last minute holding a valid score.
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
), m AS (SELECT DISTINCT us - us % 60000000 AS mu FROM valid),
n AS (SELECT mu, lead(mu) OVER (ORDER BY mu) AS nxt FROM m)
SELECT make_timestamp(mu + 60000000) AS gap_start, make_timestamp(nxt) AS gap_end,
       CAST((nxt - mu - 60000000) / 60000000 AS BIGINT) AS minutes
FROM n WHERE nxt IS NOT NULL AND nxt - mu > 60000000
