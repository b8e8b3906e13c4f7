-- Facts with their calendar date.
SELECT *, CAST(event_ts AS DATE) AS event_date FROM fact_events
