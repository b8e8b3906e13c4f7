-- Facts of type 'transaction' in time order.
SELECT * FROM fact_events WHERE event_type = 'transaction' ORDER BY event_ts, event_id
