SELECT run_id, row_number() OVER (ORDER BY m.created_at, run_id) AS queue_position,
       m.created_at, m.producer_count, l.status AS ledger_status
FROM run_manifests m LEFT JOIN load_runs l USING (run_id)
WHERE l.status IS DISTINCT FROM 'completed'
