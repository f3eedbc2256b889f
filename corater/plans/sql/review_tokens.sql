-- Positioned tokens of every non-null cleaned body.
SELECT review_id, item_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT review_id, item_id, string_split(normalized, ' ') AS t FROM ({cleaned_reviews}) WHERE body IS NOT NULL)
