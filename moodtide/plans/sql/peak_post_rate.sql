-- The ten arrival seconds with the most English posts mentioning happy.
WITH k AS (
    SELECT epoch_us(arrived_at) - epoch_us(arrived_at) % 1000000 AS su FROM posts
    WHERE lang = 'en' AND text IS NOT NULL
      AND list_has_any(regexp_extract_all(lower(text), '[#@]?[\p{L}\p{N}_]+'), ['happy', '#happy', '@happy'])
), c AS (SELECT su, count(*) AS n FROM k GROUP BY su)
SELECT CAST(row_number() OVER (ORDER BY n DESC, su) AS INTEGER) AS rank, make_timestamp(su) AS second_start, n
FROM c ORDER BY n DESC, su LIMIT 10
