-- uses: event_dedup
WITH states AS (
    SELECT * FROM event_dedup
    WHERE event_type IN ('flight_scheduled', 'flight_delay', 'flight_departed')
    QUALIFY row_number() OVER (PARTITION BY run_id, flight_id ORDER BY event_at DESC, event_id DESC) = 1
), gates AS (
    SELECT run_id, flight_id, gate FROM event_dedup WHERE gate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, flight_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT flight_id, run_id AS source_run_id, flight_number,
       make_timestamp(epoch_us(scheduled_at))::DATE AS flight_date,
       origin, dest, scheduled_at AS scheduled_dep,
       CASE WHEN event_type = 'flight_departed' THEN event_at END AS actual_dep,
       CASE event_type WHEN 'flight_departed' THEN 'departed' WHEN 'flight_delay' THEN 'delayed'
           ELSE 'scheduled' END AS status,
       gates.gate, event_at AS last_event_at, event_id AS last_event_id
FROM states LEFT JOIN gates USING (run_id, flight_id)
