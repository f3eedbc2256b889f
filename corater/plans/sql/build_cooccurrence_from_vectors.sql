-- Matrix rows rebuilt from the stored vectors.
WITH p AS ({split_vector_snapshot}),
c AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS count FROM p a JOIN p b USING (user_id) GROUP BY 1, 2)
SELECT item_id, list({'other_item_id': other_item_id, 'count': count} ORDER BY other_item_id) AS neighbors
FROM c GROUP BY 1
