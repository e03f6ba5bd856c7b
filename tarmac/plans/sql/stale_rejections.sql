-- uses: reject_quarantine
SELECT s.rejection_id, run_id, raw_key, s.reason AS stored_reason, q.reason AS current_reason,
       CASE WHEN q.reason IS NULL THEN 'cleared' WHEN q.reason = s.reason THEN 'same'
           ELSE 'reason_changed' END AS verdict
FROM rejected_events s
JOIN event_validation USING (run_id, raw_key)
LEFT JOIN reject_quarantine q USING (run_id, raw_key)
