-- The members of the manifest that each ledger entry keeps; a quoted number is unreadable.
SELECT run_id,
       try_cast(regexp_extract(COLUMNS(* EXCLUDE (run_id, raw_keys)), '^-?\d+$') AS BIGINT),
       coalesce(raw_keys, []) AS raw_keys
FROM (
    SELECT run_id,
           (document -> 'unique_event_count')::VARCHAR AS unique_event_count,
           (document -> 'expected_duplicates')::VARCHAR AS expected_duplicates,
           (document -> 'expected_rejected')::VARCHAR AS expected_rejected,
           (document -> 'expected_flights')::VARCHAR AS expected_flights,
           (document -> 'expected_delays')::VARCHAR AS expected_delays,
           (document -> 'expected_passengers')::VARCHAR AS expected_passengers,
           document ->> '$.raw_keys[*]' AS raw_keys
    FROM (SELECT run_id, CASE WHEN json_valid(manifest) THEN manifest END AS document FROM load_runs)
)
