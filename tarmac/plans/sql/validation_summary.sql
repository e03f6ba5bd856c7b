SELECT validation_id, bool_and(passed) AS all_passed, count(*) AS test_count,
       count(*) FILTER (NOT passed) AS failed_count, count(DISTINCT run_id) AS run_count,
       min(checked_at) AS started_at, max(checked_at) AS finished_at
FROM quality_reports
GROUP BY validation_id
