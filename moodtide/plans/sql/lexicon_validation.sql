-- Lexicon entries failing a check against their own ratings.
WITH s AS (
    SELECT token, valence, spread, ratings, len(ratings) AS n,
           list_avg(ratings) AS mean,
           sqrt(list_sum(list_transform(ratings, lambda r: (r - list_avg(ratings)) * (r - list_avg(ratings)))) / len(ratings)) AS sd
    FROM lexicon
)
SELECT token, 'rating_count' AS "check", CAST(n AS DOUBLE) AS detail FROM s WHERE n <> 10
UNION ALL SELECT token, 'rating_range', NULL FROM s WHERE list_bool_or(list_transform(ratings, lambda r: r < -4 OR r > 4))
UNION ALL SELECT token, 'valence_range', NULL FROM s WHERE valence < -4 OR valence > 4
UNION ALL SELECT token, 'valence_mismatch', mean FROM s WHERE abs(valence - mean) > 0.05
UNION ALL SELECT token, 'spread_missing', NULL FROM s WHERE spread IS NULL
UNION ALL SELECT token, 'spread_mismatch', sd FROM s WHERE abs(spread - sd) > 0.0001
