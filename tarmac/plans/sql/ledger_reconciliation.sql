-- uses: ledger_manifests
SELECT run_id, status, producer_count, raw_count, valid_count, duplicate_count, rejected_count,
       raw_count - valid_count - duplicate_count - rejected_count AS unaccounted,
       unaccounted = 0 AND raw_count = producer_count AS balanced,
       coalesce(valid_count = unique_event_count AND duplicate_count = expected_duplicates
           AND rejected_count = expected_rejected, false) AS matches_manifest,
       balanced AND matches_manifest AND status = 'completed' AS passed
FROM load_runs JOIN ledger_manifests USING (run_id)
