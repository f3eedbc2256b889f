-- Co-occurrence over raw rows: sum over users of n(u,i) * n(u,j).
WITH rows AS (
  SELECT DISTINCT event_id, user_id, item_id FROM rating_events
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), n AS (SELECT user_id, item_id, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT a.item_id, b.item_id AS other_item_id, CAST(sum(a.n * b.n) AS BIGINT) AS count
FROM n a JOIN n b USING (user_id) GROUP BY 1, 2
