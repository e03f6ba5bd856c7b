-- uses: reject_quarantine, id_winners
SELECT run_id, raw_key,
       CASE WHEN q.reason IS NOT NULL THEN 'rejected'
            WHEN a.id_winner <> raw_key THEN 'duplicate_id'
            WHEN key_winner <> raw_key THEN 'duplicate_natural'
            ELSE 'kept' END AS disposition,
       q.reason,
       coalesce(nullif(a.id_winner, raw_key), nullif(key_winner, raw_key)) AS beaten_by
FROM event_validation
LEFT JOIN reject_quarantine q USING (run_id, raw_key)
LEFT JOIN accepted_records a USING (run_id, raw_key)
LEFT JOIN id_winners USING (run_id, raw_key)
