-- Cleaned body of every review.
SELECT review_id, normalized FROM ({cleaned_reviews})
