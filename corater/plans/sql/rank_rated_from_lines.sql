-- Own-item ranking over every parsed '::' line of the top-level rating files.
WITH parsed AS ({delimited_lines}),
n AS (SELECT user_id, item_id, count(*) AS n, sum(rating) AS t FROM parsed GROUP BY 1, 2),
bag AS (SELECT a.item_id, sum(a.n * b.n) AS row_sum FROM n a JOIN n b USING (user_id) GROUP BY 1),
s AS (SELECT user_id, item_id, t * row_sum AS score FROM n JOIN bag USING (item_id))
SELECT user_id, CAST(rn AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rn FROM s
) WHERE rn <= 2
