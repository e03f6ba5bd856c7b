-- uses: event_parse
WITH entries AS (
    SELECT *, min(raw_key) OVER copies AS first_key
    FROM event_parse
    WHERE run_id IS NOT NULL AND flight_id IS NOT NULL AND event_id IS NOT NULL
    WINDOW copies AS (PARTITION BY run_id, flight_id, event_id)
    QUALIFY raw_key = max(raw_key) OVER copies
)
SELECT run_id, flight_id, event_id,
       row_number() OVER (PARTITION BY run_id, flight_id ORDER BY event_at NULLS LAST, first_key)
           AS timeline_position,
       event_at, raw_key,
       CASE event_type WHEN 'flight_scheduled' THEN 'Flight scheduled'
                       WHEN 'flight_delay' THEN 'Delay reported'
                       WHEN 'gate_change' THEN 'Gate updated'
                       WHEN 'passenger_checkin' THEN 'Passenger checked in'
                       WHEN 'flight_departed' THEN 'Flight departed'
                       ELSE event_type END AS event_label,
       coalesce('Gate ' || gate, '+' || nullif(delay_min, 0) || ' minutes',
           'Booking ' || split_part(pax_id, '-', -1), 'Operational event') AS detail_label
FROM entries
