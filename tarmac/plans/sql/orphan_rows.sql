SELECT 'delays' AS table_name, delay_id AS row_id, flight_id AS missing_parent
FROM delays ANTI JOIN flights USING (flight_id)
UNION ALL SELECT 'passengers', pax_id, flight_id FROM passengers ANTI JOIN flights USING (flight_id)
UNION ALL SELECT 'flights', flight_id, source_run_id
FROM flights ANTI JOIN load_runs ON run_id = source_run_id
UNION ALL SELECT 'rejected_events', rejection_id, run_id
FROM rejected_events ANTI JOIN load_runs USING (run_id)
UNION ALL SELECT 'quality_reports', report_id::VARCHAR, run_id
FROM quality_reports ANTI JOIN load_runs USING (run_id)
