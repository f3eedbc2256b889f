-- Stored vectors merged with the latest feed ratings.
SELECT user_id, prefs FROM ({upsert_vector_snapshot})
