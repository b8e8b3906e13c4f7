-- The event feed after a CSV round trip: missing-value tokens become NULL.
SELECT event_id, user_id,
       CASE WHEN event_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE event_type END AS event_type,
       event_ts
FROM event_feed
