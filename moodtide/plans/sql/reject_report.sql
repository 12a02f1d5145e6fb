-- Rejected payloads per topic and reason with their share of the topic.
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
), tw AS (
    SELECT topic, CASE WHEN value IS NULL THEN 'missing' WHEN try(decode(value)) IS NULL THEN 'not_utf8' END AS reason
    FROM tweet_records
), allr AS (
    SELECT topic, reason FROM tw
    UNION ALL
    SELECT 'sentiment', reason FROM scores
), c AS (SELECT topic, reason, count(*) AS n FROM allr GROUP BY topic, reason)
, shares AS (SELECT topic, reason, n, n / sum(n) OVER (PARTITION BY topic) AS share FROM c)
SELECT topic, reason, n, share FROM shares WHERE reason IS NOT NULL
