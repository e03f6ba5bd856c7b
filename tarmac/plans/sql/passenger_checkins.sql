-- uses: event_dedup
SELECT run_id, pax_id, min(flight_id) AS flight_id, min(event_at) AS checkin_time
FROM event_dedup
WHERE event_type = 'passenger_checkin'
GROUP BY run_id, pax_id
