-- Current rating per user and item; withdrawals (0) kept.
SELECT user_id, item_id, rating FROM (
  SELECT user_id, item_id, rating,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) AS rn
  FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)
) WHERE rn = 1
