-- Per event hour, rows a 10-minute watermark drops when posts arrive in arrival order.
WITH o AS (
    SELECT epoch_us(ts) AS tu,
           max(epoch_us(ts)) OVER (ORDER BY epoch_us(arrived_at), post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
    FROM posts
)
SELECT make_timestamp(tu - tu % 3600000000) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE hi IS NOT NULL AND tu < hi - 600000000) AS n_late,
       max((hi - tu) / 1e6) FILTER (WHERE hi IS NOT NULL AND tu < hi - 600000000) AS max_behind_s
FROM o GROUP BY 1
