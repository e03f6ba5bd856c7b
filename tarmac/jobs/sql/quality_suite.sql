-- uses: row_counts_vs_manifest, ledger_reconciliation, orphan_rows, duplicate_flight_keys, final_state_exceptions
WITH undelivered AS (
    SELECT DISTINCT run_id, raw_key
    FROM (SELECT run_id, unnest(raw_keys) AS raw_key FROM ledger_manifests)
    ANTI JOIN (
        SELECT raw_key FROM raw_envelopes JOIN broker_records USING (topic, partition_no, offset_no)
        WHERE encode(payload) = message_value
    ) USING (raw_key)
), checks AS (
    SELECT run_id,
           (SELECT count(raw_key) FROM undelivered u WHERE u.run_id = c.run_id) AS delivery,
           (flight_count IS DISTINCT FROM expected_flights)::BIGINT
               + (delay_count IS DISTINCT FROM expected_delays)::BIGINT
               + (passenger_count IS DISTINCT FROM expected_passengers)::BIGINT AS row_counts,
           (SELECT count(*) FROM orphan_rows WHERE table_name IN ('delays', 'passengers')) AS no_orphans,
           (SELECT count(*) FROM duplicate_flight_keys WHERE source_run_id = c.run_id) AS unique_flights,
           (NOT balanced)::BIGINT + (NOT matches_manifest)::BIGINT AS event_accounting,
           (SELECT count(*) FROM final_state_exceptions WHERE source_run_id = c.run_id)
               + (flight_count IS DISTINCT FROM expected_flights)::BIGINT AS final_state
    FROM row_counts_vs_manifest c JOIN ledger_reconciliation USING (run_id)
    WHERE status = 'completed'
)
SELECT run_id, test_name, findings = 0 AS passed, findings
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (run_id)) INTO NAME test_name VALUE findings)
