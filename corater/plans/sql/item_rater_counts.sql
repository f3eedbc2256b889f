-- Users currently preferring each item and their rating sum.
WITH prefs AS ({current_prefs})
SELECT item_id, count(*) AS raters, sum(rating) AS rating_sum FROM prefs GROUP BY 1
