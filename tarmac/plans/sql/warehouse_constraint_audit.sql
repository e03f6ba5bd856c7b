SELECT *, bad_rows = 0 AS passed
FROM (
    SELECT 'run_status' AS rule_name, count(*) AS rows_checked,
           count(*) FILTER (status NOT IN ('pending', 'completed', 'failed')) AS bad_rows FROM load_runs
    UNION ALL SELECT 'run_counts', count(*), count(*) FILTER (producer_count < 0 OR raw_count < 0
        OR valid_count < 0 OR rejected_count < 0 OR duplicate_count < 0) FROM load_runs
    UNION ALL SELECT 'flight_run', count(*),
        count(*) FILTER (source_run_id NOT IN (SELECT run_id FROM load_runs)) FROM flights
    UNION ALL SELECT 'flight_status', count(*),
        count(*) FILTER (status NOT IN ('scheduled', 'delayed', 'departed')) FROM flights
    UNION ALL SELECT 'airport_code', count(*), count(*) FILTER (
        NOT regexp_full_match(origin, '[A-Z]{3}') OR NOT regexp_full_match(dest, '[A-Z]{3}')) FROM flights
    UNION ALL SELECT 'same_airport', count(*), count(*) FILTER (origin = dest) FROM flights
    UNION ALL SELECT 'service_date', count(*),
        count(*) FILTER (flight_date <> make_timestamp(epoch_us(scheduled_dep))::DATE) FROM flights
    UNION ALL SELECT 'departure', count(*),
        count(*) FILTER ((status = 'departed') <> (actual_dep IS NOT NULL)) FROM flights
    UNION ALL SELECT 'delay_flight', count(*),
        count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM flights)) FROM delays
    UNION ALL SELECT 'delay_range', count(*),
        count(*) FILTER (delay_min NOT BETWEEN 0 AND 1440) FROM delays
    UNION ALL SELECT 'passenger_flight', count(*),
        count(*) FILTER (flight_id NOT IN (SELECT flight_id FROM flights)) FROM passengers
    UNION ALL SELECT 'rejection_run', count(*),
        count(*) FILTER (run_id NOT IN (SELECT run_id FROM load_runs)) FROM rejected_events
    UNION ALL SELECT 'report_run', count(*),
        count(*) FILTER (run_id NOT IN (SELECT run_id FROM load_runs)) FROM quality_reports
)
