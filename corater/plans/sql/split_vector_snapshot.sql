-- One preference row per non-zero stored vector entry.
SELECT user_id, e.item_id, e.rating FROM (SELECT user_id, unnest(prefs) AS e FROM vector_snapshot) WHERE e.rating <> 0
