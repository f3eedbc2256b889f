-- Quarantined feed rows with the first reason that applies.
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, rating FROM rating_events),
r AS (
  SELECT e.*, CASE
    WHEN rating IS NULL THEN 'null_rating'
    WHEN isnan(rating) THEN 'nan_rating'
    WHEN rating < 0 OR rating > 5 OR rating * 2 <> floor(rating * 2) THEN 'out_of_range'
    WHEN item_id NOT IN (SELECT item_id FROM titles) THEN 'unknown_item' END AS reason
  FROM e
)
SELECT * FROM r WHERE reason IS NOT NULL
