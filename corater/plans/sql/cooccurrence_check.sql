-- One-row sanity report of the rebuilt matrix.
WITH prefs AS ({current_prefs}), cooc AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS c
  FROM prefs a JOIN prefs b USING (user_id) GROUP BY 1, 2
), diag AS (SELECT item_id, c AS d FROM cooc WHERE item_id = other_item_id),
cells AS (
  SELECT x.*, y.c AS mirror, d1.d AS d1, d2.d AS d2 FROM cooc x
  LEFT JOIN cooc y ON x.item_id = y.other_item_id AND x.other_item_id = y.item_id
  LEFT JOIN diag d1 ON x.item_id = d1.item_id LEFT JOIN diag d2 ON x.other_item_id = d2.item_id
)
SELECT (SELECT count(*) FROM prefs) AS prefs, (SELECT count(DISTINCT user_id) FROM prefs) AS users,
       (SELECT count(DISTINCT item_id) FROM prefs) AS items, (SELECT count(*) FROM cells) AS cells,
       (SELECT sum(c) FROM cells)::BIGINT AS total,
       (SELECT sum(n * n) FROM (SELECT count(*) AS n FROM prefs GROUP BY user_id))::BIGINT AS square_sum,
       (SELECT count(*) FROM cells WHERE mirror IS NULL OR mirror <> c) AS asymmetric,
       (SELECT count(*) FROM cells WHERE c > least(coalesce(d1, 0), coalesce(d2, 0))) AS above_diagonal
