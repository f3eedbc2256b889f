-- One sorted sparse vector per user; empty when every current rating is 0.
WITH latest AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) AS rn
    FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)) WHERE rn = 1
)
SELECT user_id,
       coalesce(list({'item_id': item_id, 'rating': rating} ORDER BY item_id) FILTER (WHERE rating <> 0), []) AS prefs
FROM latest GROUP BY user_id
