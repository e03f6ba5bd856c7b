-- uses: listed_keys
SELECT run_id, count(l.raw_key) AS listed_count, count(e.raw_key) AS landed_count,
       listed_count - landed_count AS missing_count,
       min(l.raw_key) FILTER (e.raw_key IS NULL) AS first_missing_key,
       missing_count = 0 AS is_complete
FROM run_manifests
LEFT JOIN listed_keys l USING (run_id)
LEFT JOIN raw_envelopes e ON e.raw_key = l.raw_key
GROUP BY run_id
