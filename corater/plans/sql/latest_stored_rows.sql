-- The latest stored matrix row of every item, ties to the greater count total.
SELECT item_id, list_sort(neighbors) AS neighbors, built_at FROM cooc_snapshot
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY built_at DESC,
  list_sum([c.count FOR c IN neighbors]) DESC) = 1
