SELECT run_id, len(raw_keys) AS key_count, len(list_distinct(raw_keys)) AS distinct_key_count,
       concat_ws(';',
           CASE WHEN NOT regexp_full_match(run_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
               THEN 'bad_run_id' END,
           CASE WHEN key_count = 0 THEN 'no_keys' END,
           CASE WHEN distinct_key_count < key_count THEN 'repeated_keys' END,
           CASE WHEN key_count <> producer_count THEN 'count_mismatch' END) AS problems,
       problems = '' AS is_valid
FROM run_manifests
