SELECT run_id, row_number() OVER (ORDER BY created_at DESC, run_id) AS recency,
       left(run_id, 8) AS run_label, created_at, transformed_at, status, error_text,
       producer_count, raw_count, valid_count, duplicate_count, rejected_count,
       run_id IS NOT DISTINCT FROM (
           SELECT run_id FROM load_runs WHERE status = 'completed' AND transformed_at IS NOT NULL
           ORDER BY transformed_at DESC, run_id LIMIT 1) AS is_latest_completed
FROM load_runs
