-- Each item's ten most co-occurring other items.
WITH prefs AS ({current_prefs}), cooc AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS count
  FROM prefs a JOIN prefs b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY 1, 2
)
SELECT item_id, CAST(rn AS INTEGER) AS rank, other_item_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY count DESC, other_item_id) AS rn FROM cooc
) WHERE rn <= 10
