-- uses: booking_conflicts
SELECT sha256(run_id || raw_key) AS rejection_id, run_id, raw_key, reason, payload
FROM (
    SELECT run_id, raw_key, reasons AS reason FROM event_validation WHERE NOT eligible
    UNION ALL SELECT run_id, raw_key, 'missing_or_conflicting_schedule' FROM schedule_conflicts
    UNION ALL SELECT run_id, raw_key, 'booking_assigned_to_multiple_flights' FROM booking_conflicts
) JOIN raw_envelopes USING (raw_key)
