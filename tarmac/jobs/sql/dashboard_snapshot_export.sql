-- uses: run_history, ledger_manifests, flight_board, latest_quality_checks, payload_objects
WITH runs AS (
    SELECT * FROM run_history JOIN ledger_manifests USING (run_id) WHERE recency <= 12
), walk AS (
    SELECT run_id, document,
           bool_and(e.raw_key IS NOT NULL) OVER (PARTITION BY run_id ORDER BY place) AS reached
    FROM (SELECT run_id, unnest(raw_keys) AS raw_key, generate_subscripts(raw_keys, 1) AS place FROM runs) l
    LEFT JOIN payload_objects e ON e.raw_key = l.raw_key
    WHERE place <= 500
)
SELECT run_id, recency::INTEGER AS recency, status,
       (SELECT count(*) FROM flight_board WHERE source_run_id = r.run_id) AS flight_count,
       (SELECT coalesce(sum(b.passenger_count), 0)::BIGINT FROM flight_board b
        WHERE source_run_id = r.run_id) AS passenger_count,
       (SELECT coalesce(sum(delay_min), 0)::BIGINT FROM flight_board
        WHERE source_run_id = r.run_id) AS delay_minutes,
       (SELECT count(*) FROM latest_quality_checks q WHERE q.run_id = r.run_id) AS check_count,
       (SELECT count(document) FROM walk w WHERE w.run_id = r.run_id AND reached) AS event_count,
       EXISTS (FROM walk w WHERE w.run_id = r.run_id AND NOT reached) AS raw_unavailable,
       len(raw_keys) > 500 AS truncated
FROM runs r
