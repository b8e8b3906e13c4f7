-- Each raw type spelling, its staged spelling and its row count.
SELECT event_type AS raw_type,
       lower(replace(trim(event_type, ' '), 'İ', 'i' || chr(775))) AS staged_type,
       CAST(count(*) AS BIGINT) AS cnt
FROM raw_events WHERE event_type IS NOT NULL GROUP BY event_type
