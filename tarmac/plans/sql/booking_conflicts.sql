-- uses: schedule_conflicts
SELECT run_id, raw_key, pax_id, flight_id,
       count(DISTINCT flight_id) OVER (PARTITION BY run_id, pax_id) AS flight_count
FROM eligible_records ANTI JOIN schedule_conflicts USING (run_id, raw_key)
WHERE event_type = 'passenger_checkin'
QUALIFY flight_count > 1
