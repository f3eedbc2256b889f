-- Each latest stored row with the users currently preferring its item.
WITH rows AS ({latest_stored_rows}), prefs AS ({current_prefs}),
r AS (SELECT item_id, list({'user_id': user_id, 'rating': rating} ORDER BY user_id) AS raters FROM prefs GROUP BY 1)
SELECT item_id, neighbors, coalesce(raters, []) AS raters FROM rows LEFT JOIN r USING (item_id)
