-- Top-2 per user from the stored vectors and the latest stored matrix rows.
WITH rows AS ({latest_stored_rows}), prefs AS ({split_vector_snapshot}),
cells AS (SELECT item_id, c.other_item_id, c.count FROM (SELECT item_id, unnest(neighbors) AS c FROM rows)),
s AS (SELECT p.user_id, c.other_item_id AS item_id, sum(p.rating * c.count) AS score FROM prefs p JOIN cells c USING (item_id) GROUP BY 1, 2)
SELECT user_id, CAST(rn AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rn FROM s WHERE score <> 0
) WHERE rn <= 2
