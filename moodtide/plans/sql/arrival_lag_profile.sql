-- Hourly profile of the lag between creation and arrival of posts.
WITH l AS (
    SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS hu, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS lag FROM posts
)
SELECT make_timestamp(hu) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE lag < 0) AS n_early, count(*) FILTER (WHERE lag > 60) AS n_over_1m,
       count(*) FILTER (WHERE lag > 600) AS n_over_10m, count(*) FILTER (WHERE lag > 3600) AS n_over_1h,
       max(lag) AS max_lag_s
FROM l GROUP BY hu
