-- One row per review with the smallest other review id of the same text up to case and edge blanks.
WITH r AS (SELECT DISTINCT review_id, user_id, item_id, posted_at, lang, body FROM reviews),
k AS (SELECT *, nullif(lower(regexp_replace(body, '^\s+|\s+$', '', 'g')), '') AS k FROM r)
SELECT review_id, user_id, item_id, posted_at, lang, body,
  (SELECT min(o.review_id) FROM k o WHERE o.k = k.k AND o.review_id <> k.review_id) AS dup_of
FROM k
