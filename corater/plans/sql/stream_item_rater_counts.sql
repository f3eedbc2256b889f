-- Users whose current rating of each item is non-zero, for every item with a usable row.
WITH latest AS (
  SELECT item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) AS rn
    FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)) WHERE rn = 1
)
SELECT item_id, count(*) FILTER (WHERE rating <> 0) AS raters FROM latest GROUP BY 1
