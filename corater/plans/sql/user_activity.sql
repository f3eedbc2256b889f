-- Per user activity over usable events.
WITH rows AS (
  SELECT DISTINCT event_id, user_id, item_id, rating, event_time FROM rating_events
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), latest AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) = 1
)
SELECT user_id, count(*) AS events, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE rating = 0) AS zeros, min(event_time) AS first_event,
       max(event_time) AS last_event,
       (SELECT count(*) FROM latest l WHERE l.user_id = r.user_id AND l.rating <> 0) AS current
FROM rows r GROUP BY user_id
