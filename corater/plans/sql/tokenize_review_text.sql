-- Positioned tokens of every non-null cleaned body.
SELECT review_id, pos, token FROM ({review_tokens})
