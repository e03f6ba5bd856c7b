WITH run_causes AS (
    SELECT run_id, CASE WHEN status NOT IN ('pending', 'completed', 'failed')
        OR least(producer_count, raw_count, valid_count, rejected_count, duplicate_count) < 0
        THEN 'rule' END AS cause
    FROM load_runs
), flight_faults AS (
    SELECT f.*, CASE
        WHEN r.run_id IS NULL THEN 'orphan'
        WHEN status NOT IN ('scheduled', 'delayed', 'departed') OR origin = dest
            OR NOT regexp_full_match(origin, '[A-Z]{3}') OR NOT regexp_full_match(dest, '[A-Z]{3}')
            OR flight_date <> make_timestamp(epoch_us(scheduled_dep))::DATE
            OR (status = 'departed') <> (actual_dep IS NOT NULL) THEN 'rule'
        WHEN r.cause IS NOT NULL THEN 'parent' END AS fault
    FROM flights f LEFT JOIN run_causes r ON r.run_id = source_run_id
), flight_causes AS (
    SELECT flight_id, source_run_id, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY fault, source_run_id, flight_number, flight_date ORDER BY flight_id) > 1
        THEN 'duplicate' END) AS cause
    FROM flight_faults
), other_faults AS (
    SELECT 'delays' AS table_name, delay_id AS row_id, 0 AS id_number, d.flight_id AS parent_id,
        [epoch_us(occurred_at)::VARCHAR] AS rest_of_key, CASE
        WHEN f.flight_id IS NULL THEN 'orphan'
        WHEN delay_min NOT BETWEEN 0 AND 1440 THEN 'rule'
        WHEN f.cause IS NOT NULL THEN 'parent' END AS fault
    FROM delays d LEFT JOIN flight_causes f ON f.flight_id = d.flight_id
    UNION ALL SELECT 'passengers', pax_id, 0, p.flight_id, [pax_id],
        CASE WHEN f.flight_id IS NULL THEN 'orphan' WHEN f.cause IS NOT NULL THEN 'parent' END
    FROM passengers p LEFT JOIN flight_causes f ON f.flight_id = p.flight_id
    UNION ALL SELECT 'rejected_events', rejection_id, 0, e.run_id, [raw_key],
        CASE WHEN r.run_id IS NULL THEN 'orphan' WHEN r.cause IS NOT NULL THEN 'parent' END
    FROM rejected_events e LEFT JOIN run_causes r ON r.run_id = e.run_id
    UNION ALL SELECT 'quality_reports', report_id::VARCHAR, report_id, q.run_id,
        [validation_id, test_name],
        CASE WHEN r.run_id IS NULL THEN 'orphan' WHEN r.cause IS NOT NULL THEN 'parent' END
    FROM quality_reports q LEFT JOIN run_causes r ON r.run_id = q.run_id
)
SELECT * FROM (
    SELECT table_name, row_id, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY table_name, fault, parent_id, rest_of_key ORDER BY id_number, row_id) > 1
        THEN 'duplicate' END) AS cause, parent_id
    FROM other_faults
    UNION ALL SELECT 'flights', flight_id, cause, source_run_id FROM flight_causes
    UNION ALL SELECT 'load_runs', run_id, cause, NULL FROM run_causes
)
WHERE cause IS NOT NULL
