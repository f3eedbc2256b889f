-- Distinct reviews and uses of every cleaned #tag.
SELECT token AS tag, count(DISTINCT review_id) AS reviews, count(*) AS occurrences
FROM ({review_tokens}) WHERE token LIKE '#_%' GROUP BY 1
