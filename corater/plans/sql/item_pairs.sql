-- Every ordered pair of one user's preferred items.
WITH prefs AS ({current_prefs})
SELECT a.user_id, a.item_id, b.item_id AS other_item_id FROM prefs a JOIN prefs b USING (user_id)
