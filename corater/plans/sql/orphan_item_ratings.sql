-- Rated items missing from the catalog.
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, event_time FROM rating_events)
SELECT item_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM e WHERE item_id NOT IN (SELECT item_id FROM titles) GROUP BY 1
