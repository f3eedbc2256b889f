-- Users preferring both items.
WITH prefs AS ({current_prefs})
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS count
FROM prefs a JOIN prefs b USING (user_id) GROUP BY 1, 2
