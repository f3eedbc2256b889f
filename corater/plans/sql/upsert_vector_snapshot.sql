-- Stored vectors merged with the latest feed ratings.
WITH latest AS (
  SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, rating DESC) AS rn
    FROM rating_events WHERE rating IS NOT NULL AND NOT isnan(rating)) WHERE rn = 1
), old AS (SELECT user_id, e.item_id, e.rating FROM (SELECT user_id, unnest(prefs) AS e FROM vector_snapshot)),
users AS (SELECT user_id FROM vector_snapshot UNION SELECT user_id FROM latest),
cells AS (SELECT user_id, item_id, old.rating AS o, latest.rating AS n FROM old FULL JOIN latest USING (user_id, item_id))
SELECT u.user_id,
  coalesce(list({'item_id': item_id, 'rating': coalesce(n, o)} ORDER BY item_id) FILTER (WHERE item_id IS NOT NULL AND (n IS NULL OR n <> 0)), []) AS prefs,
  (u.user_id NOT IN (SELECT user_id FROM vector_snapshot))
    OR coalesce(bool_or(n IS NOT NULL AND ((o IS NULL AND n <> 0) OR (o IS NOT NULL AND n <> o))), false) AS changed
FROM users u LEFT JOIN cells USING (user_id) GROUP BY 1
