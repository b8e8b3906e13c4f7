-- What a reader sees when the mart load stops before publishing: the stored facts.
SELECT * FROM fact_events
