-- uses: run_accounting, manifest_validation, flight_state_fold, delay_observations, passenger_checkins
SELECT run_id, raw_count, valid_count, duplicate_count, rejected_count,
       (SELECT count(*) FROM flight_state_fold WHERE source_run_id = a.run_id) AS flight_count,
       (SELECT count(*) FROM delay_observations d WHERE d.run_id = a.run_id) AS delay_count,
       (SELECT count(*) FROM passenger_checkins p WHERE p.run_id = a.run_id) AS passenger_count
FROM run_accounting a JOIN manifest_validation USING (run_id)
WHERE is_valid AND raw_count = key_count
