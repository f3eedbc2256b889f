-- Per UTC day of event time: events, late arrivals and the worst delay.
WITH e AS (SELECT DISTINCT event_id, event_time, ingest_time FROM rating_events)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000) AS late,
       CAST(floor(max(epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1
