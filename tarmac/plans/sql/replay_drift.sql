-- uses: flight_state_fold
SELECT source_run_id, flight_id,
       CASE WHEN s.status IS NULL THEN 'not_stored' WHEN r.status IS NULL THEN 'not_rebuilt'
           ELSE 'changed' END AS finding,
       s.status AS stored_status, r.status AS rebuilt_status,
       s.actual_dep AS stored_actual_dep, r.actual_dep AS rebuilt_actual_dep,
       s.gate AS stored_gate, r.gate AS rebuilt_gate
FROM flights s FULL JOIN flight_state_fold r USING (source_run_id, flight_id)
WHERE source_run_id IN (
        SELECT run_id FROM run_manifests JOIN load_runs l USING (run_id) WHERE l.status = 'completed')
  AND (s.status IS DISTINCT FROM r.status OR s.actual_dep IS DISTINCT FROM r.actual_dep
       OR s.gate IS DISTINCT FROM r.gate)
