-- Every usable rating of each user, sorted by item then rating.
WITH rows AS (
  SELECT DISTINCT event_id, user_id, item_id, rating FROM rating_events
  WHERE rating IS NOT NULL AND NOT isnan(rating)
)
SELECT user_id, list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating) AS history
FROM rows GROUP BY 1
