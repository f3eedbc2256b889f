-- Each user's two own items with the highest own-item score.
WITH s AS ({score_rated_items})
SELECT user_id, CAST(rn AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rn FROM s
) WHERE rn <= 2
