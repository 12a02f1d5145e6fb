-- Posts whose text has the token happy, #happy or @happy (case ignored).
SELECT post_id, make_timestamp(epoch_us(ts)) AS ts, lang, text FROM posts
WHERE text IS NOT NULL
  AND list_has_any(regexp_extract_all(lower(text), '[#@]?[\p{L}\p{N}_]+'), ['happy', '#happy', '@happy'])
