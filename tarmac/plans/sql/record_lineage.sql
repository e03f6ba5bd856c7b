-- uses: event_parse
SELECT f.flight_id, source_run_id, l.status AS run_status, last_event_id,
       count(e.raw_key) OVER (PARTITION BY f.flight_id) AS source_count, e.raw_key, payload
FROM flights f
LEFT JOIN load_runs l ON l.run_id = source_run_id
LEFT JOIN event_parse e
  ON e.run_id = source_run_id AND e.flight_id = f.flight_id AND e.event_id = last_event_id
LEFT JOIN raw_envelopes r ON r.raw_key = e.raw_key
QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY sha256(payload), e.raw_key) = 1
