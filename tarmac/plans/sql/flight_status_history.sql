-- uses: event_dedup
WITH states AS (
    SELECT run_id, flight_id, event_at AS valid_from,
           last_value(CASE event_type WHEN 'flight_scheduled' THEN 'scheduled'
                                      WHEN 'flight_delay' THEN 'delayed'
                                      WHEN 'flight_departed' THEN 'departed' END IGNORE NULLS)
               OVER so_far AS status,
           last_value(gate IGNORE NULLS) OVER so_far AS gate
    FROM event_dedup
    WINDOW so_far AS (PARTITION BY run_id, flight_id ORDER BY event_at, event_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, flight_id, event_at ORDER BY event_id DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY run_id, flight_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
         OR status IS DISTINCT FROM lag(status) OVER in_time
         OR gate IS DISTINCT FROM lag(gate) OVER in_time
)
SELECT run_id, flight_id, valid_from,
       lead(valid_from) OVER (PARTITION BY run_id, flight_id ORDER BY valid_from) AS valid_to,
       status, gate
FROM changes
