-- Occurrences and reviews of every non-empty cleaned token.
SELECT token, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
FROM ({review_tokens}) WHERE token <> '' GROUP BY 1
