-- One sparse matrix row per preferred item, cells sorted by the other item.
WITH c AS ({cooccurrence})
SELECT item_id, list({'other_item_id': other_item_id, 'count': count} ORDER BY other_item_id) AS neighbors
FROM c GROUP BY 1
