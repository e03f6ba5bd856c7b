-- uses: event_validation
SELECT v.run_id, e.* EXCLUDE (run_id, pax_id),
       CASE WHEN event_type = 'passenger_checkin' THEN pax_id END AS pax_id,
       sha256(payload) AS payload_hash
FROM event_validation v
JOIN event_parse e ON e.raw_key = v.raw_key
JOIN raw_envelopes r ON r.raw_key = v.raw_key
WHERE eligible
