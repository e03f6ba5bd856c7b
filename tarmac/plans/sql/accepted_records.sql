-- uses: booking_conflicts
SELECT *,
       first_value(raw_key) OVER (PARTITION BY run_id, event_id ORDER BY payload_hash, raw_key) AS id_winner
FROM eligible_records
ANTI JOIN schedule_conflicts USING (run_id, raw_key)
ANTI JOIN booking_conflicts USING (run_id, raw_key)
