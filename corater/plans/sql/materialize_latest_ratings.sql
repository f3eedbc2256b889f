-- Latest rating per user and item with its event time.
SELECT user_id, item_id, rating, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) AS rn
  FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)) WHERE rn = 1
