-- Per item: current ratings, withdrawals and the mean of the rest.
WITH latest AS (
  SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) AS rn
    FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)) WHERE rn = 1
)
SELECT item_id, count(*) AS latest, count(*) FILTER (WHERE rating = 0) AS withdrawn,
       avg(rating) FILTER (WHERE rating <> 0) AS mean_rating
FROM latest GROUP BY 1
