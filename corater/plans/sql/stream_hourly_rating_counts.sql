-- Rows per UTC hour of event time and source, copies of an event counted once.
WITH e AS (SELECT DISTINCT event_id, rating, event_time, source FROM rating_events)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, source, count(*) AS events,
       count(*) FILTER (WHERE rating = 0) AS zeros
FROM e GROUP BY 1, 2
