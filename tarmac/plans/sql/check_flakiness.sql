SELECT test_name, count(*) AS result_count, count(*) FILTER (NOT passed) AS failure_count,
       count(previous) AS rerun_count, count(*) FILTER (passed <> previous) AS flip_count,
       flip_count / nullif(rerun_count, 0) AS flip_rate,
       count(*) FILTER (next_one IS NULL AND NOT passed) AS failing_runs
FROM (
    SELECT test_name, passed, lag(passed) OVER reruns AS previous, lead(passed) OVER reruns AS next_one
    FROM quality_reports
    WINDOW reruns AS (PARTITION BY run_id, test_name ORDER BY checked_at, report_id)
)
GROUP BY test_name
