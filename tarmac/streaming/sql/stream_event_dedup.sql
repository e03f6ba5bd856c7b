-- uses: live_validation
SELECT run_id, event_id, raw_key, event_type, flight_id, event_at
FROM live_validation
WHERE reasons = ''
QUALIFY row_number() OVER (PARTITION BY run_id, event_id ORDER BY sha256(payload), raw_key) = 1
