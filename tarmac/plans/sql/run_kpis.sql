-- uses: flight_board, latest_quality_checks
WITH traffic AS (
    SELECT run_id, count(flight_id) AS flight_count,
           count(*) FILTER (b.status = 'departed') AS departed_count,
           flight_count - departed_count AS remaining_count,
           avg(coalesce(delay_min, 0)) AS avg_delay_min,
           count(*) FILTER (delay_min > 0) AS delayed_count,
           coalesce(sum(b.passenger_count), 0)::BIGINT AS passenger_count
    FROM load_runs LEFT JOIN flight_board b ON source_run_id = run_id
    GROUP BY run_id
), checks AS (
    SELECT run_id, count(report_id) AS checks_total, count(*) FILTER (passed) AS checks_passed
    FROM load_runs LEFT JOIN latest_quality_checks USING (run_id)
    GROUP BY run_id
)
SELECT *, coalesce(round(100 * checks_passed / nullif(checks_total, 0)), 0)::INTEGER AS pass_percent,
       CASE WHEN checks_total = 0 THEN 'Awaiting validation'
            WHEN checks_total = checks_passed THEN 'All validations passed'
            ELSE 'Validation exceptions' END AS quality_label
FROM traffic JOIN checks USING (run_id)
