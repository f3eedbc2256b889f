-- Per user: preferences, pairs and partial products of the flagship.
WITH prefs AS ({current_prefs}), cooc AS (
  SELECT a.item_id, b.item_id AS other_item_id FROM prefs a JOIN prefs b USING (user_id) GROUP BY 1, 2
), rl AS (SELECT item_id, count(*) AS cells FROM cooc GROUP BY 1)
SELECT user_id, count(*) AS n, count(*) * count(*) AS pairs, sum(cells)::BIGINT AS products
FROM prefs JOIN rl USING (item_id) GROUP BY 1
