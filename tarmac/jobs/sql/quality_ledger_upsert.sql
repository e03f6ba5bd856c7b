WITH recorded AS (
    SELECT validation_id, run_id, test_name, outcome = 'passed' AS passed,
           CASE WHEN passed THEN 'assertion passed' ELSE left(coalesce(failure_text, ''), 8000) END
               AS details,
           reported_at AS checked_at
    FROM check_outcomes
    WHERE run_id IS NOT NULL AND (phase = 'call' OR (phase = 'setup' AND outcome = 'failed'))
    QUALIFY row_number() OVER (PARTITION BY validation_id, run_id, test_name ORDER BY outcome_id DESC) = 1
)
SELECT validation_id, run_id, test_name, coalesce(r.passed, q.passed) AS passed,
       coalesce(r.details, q.details) AS details, coalesce(r.checked_at, q.checked_at) AS checked_at,
       report_id AS stored_report_id
FROM recorded r FULL JOIN quality_reports q USING (validation_id, run_id, test_name)
