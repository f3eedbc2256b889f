-- Own-item scores: t(u,i) times the sum of item i's raw-row co-occurrence row.
WITH rows AS (
  SELECT DISTINCT event_id, user_id, item_id, rating FROM rating_events
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), n AS (SELECT user_id, item_id, count(*) AS n, sum(rating) AS t FROM rows GROUP BY 1, 2),
bag AS (SELECT a.item_id, sum(a.n * b.n) AS row_sum FROM n a JOIN n b USING (user_id) GROUP BY 1)
SELECT user_id, item_id, t * row_sum AS score FROM n JOIN bag USING (item_id)
