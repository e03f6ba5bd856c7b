SELECT DISTINCT run_id, raw_key
FROM (SELECT run_id, unnest(raw_keys) AS raw_key FROM run_manifests)
WHERE raw_key IS NOT NULL
