-- The twenty authors with the most distinct statuses, their English count and share.
WITH once AS (
    SELECT post_id, any_value(author_id) AS author_id, any_value(lang) AS lang FROM posts
    WHERE author_id IS NOT NULL GROUP BY post_id
), a AS (
    SELECT author_id, count(*) AS n_posts, count(*) FILTER (WHERE lang = 'en') AS n_en FROM once GROUP BY author_id
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, author_id) AS INTEGER) AS rank, author_id, n_posts, n_en,
       n_posts / (SELECT count(*) FROM once) AS share
FROM a ORDER BY n_posts DESC, author_id LIMIT 20
