-- uses: eligible_records
WITH parents AS (
    SELECT * FROM eligible_records WHERE event_type = 'flight_scheduled'
    QUALIFY row_number() OVER (PARTITION BY run_id, flight_id ORDER BY event_at, event_id, raw_key) = 1
)
SELECT e.run_id, e.raw_key, e.flight_id, p.raw_key AS parent_raw_key,
       CASE WHEN p.raw_key IS NULL THEN 'no_schedule' ELSE concat_ws(';',
           CASE WHEN e.origin <> p.origin THEN 'origin' END,
           CASE WHEN e.dest <> p.dest THEN 'dest' END,
           CASE WHEN e.scheduled_at <> p.scheduled_at THEN 'scheduled_at' END,
           CASE WHEN e.flight_number <> p.flight_number THEN 'flight_number' END) END AS differing
FROM eligible_records e LEFT JOIN parents p ON p.run_id = e.run_id AND p.flight_id = e.flight_id
WHERE differing <> ''
