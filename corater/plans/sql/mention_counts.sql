-- Distinct reviews and uses of every cleaned @name.
SELECT token AS mention, count(DISTINCT review_id) AS reviews, count(*) AS occurrences
FROM ({review_tokens}) WHERE token LIKE '@_%' GROUP BY 1
