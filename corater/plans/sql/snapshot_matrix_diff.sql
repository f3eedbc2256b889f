-- Per item: cells added, removed, changed and unchanged since the stored matrix.
WITH prefs AS ({current_prefs}),
new AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n FROM prefs a JOIN prefs b USING (user_id) GROUP BY 1, 2),
rows AS ({latest_stored_rows}),
old AS (SELECT item_id, c.other_item_id, c.count AS o FROM (SELECT item_id, unnest(neighbors) AS c FROM rows)),
cells AS (SELECT coalesce(new.item_id, old.item_id) AS item_id, n, o FROM new FULL JOIN old USING (item_id, other_item_id)),
items AS (SELECT item_id FROM rows UNION SELECT item_id FROM new)
SELECT i.item_id,
  count(*) FILTER (WHERE o IS NULL AND n IS NOT NULL) AS added, count(*) FILTER (WHERE n IS NULL AND o IS NOT NULL) AS removed,
  count(*) FILTER (WHERE n <> o) AS changed, count(*) FILTER (WHERE n = o) AS same
FROM items i LEFT JOIN cells USING (item_id) GROUP BY 1
