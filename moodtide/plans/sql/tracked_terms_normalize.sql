-- The tracking list cleaned: trimmed, white space folded, lower-cased, merged.
WITH t AS (
    SELECT term_id, lower(trim(regexp_replace(term, '\s+', ' ', 'g'))) AS term, languages FROM tracked_terms
)
SELECT term, list_sort(list(term_id)) AS term_ids,
       CASE WHEN bool_or(languages IS NULL) THEN NULL ELSE list_sort(list_distinct(flatten(list(languages)))) END AS languages
FROM t WHERE term <> '' GROUP BY term
