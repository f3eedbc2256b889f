-- One row per event id.
SELECT DISTINCT event_id, user_id, item_id, rating, event_time, ingest_time, source FROM rating_events
