-- Facts of the busiest visitor in time order.
SELECT * FROM fact_events WHERE user_id = 99000017 ORDER BY event_ts, event_id
