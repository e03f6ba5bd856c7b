SELECT run_id, raw_key, reason, regexp_extract_all(reason, '[^;]+') AS reason_list, payload,
       status AS run_status
FROM rejected_events LEFT JOIN load_runs USING (run_id)
