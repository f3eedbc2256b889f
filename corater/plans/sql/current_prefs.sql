-- Current non-zero preferences of the typed feed (shared prefix of the feed queries).
WITH usable AS (
  SELECT DISTINCT event_id, user_id, item_id, rating, event_time
  FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)
), latest AS (
  SELECT user_id, item_id, rating, event_time FROM usable
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) = 1
)
SELECT user_id, item_id, rating FROM latest WHERE rating <> 0
