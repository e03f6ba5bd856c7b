WITH staged AS (
    SELECT * FROM (SELECT DISTINCT stage_id, flight.* FROM staged_rows)
    WHERE flight_id IS NOT NULL AND source_run_id IS NOT NULL AND last_event_at IS NOT NULL
      AND last_event_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY stage_id, flight_id) = 1
), versions AS (
    SELECT * FROM staged UNION ALL BY NAME SELECT * FROM flights
), originals AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY stage_id NULLS FIRST) = 1
)
SELECT flight_id, source_run_id, o.flight_number, o.flight_date, v.origin, v.dest, v.scheduled_dep,
       v.actual_dep, v.status, v.gate, v.last_event_at, v.last_event_id
FROM originals o JOIN versions v USING (flight_id, source_run_id)
QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY v.last_event_at DESC, v.last_event_id DESC, v.stage_id DESC NULLS LAST) = 1
