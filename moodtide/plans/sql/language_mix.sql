-- Hourly count and share of posts per language tag as stored.
WITH c AS (
    SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS hu, lang, count(*) AS n FROM posts GROUP BY 1, 2
)
SELECT make_timestamp(hu) AS window_start, lang, n, n / sum(n) OVER (PARTITION BY hu) AS share FROM c
