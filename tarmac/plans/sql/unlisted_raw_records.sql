-- uses: event_parse, listed_keys
SELECT *, claimed_run_id IN (SELECT run_id FROM run_manifests) AS has_manifest
FROM (
    SELECT topic, coalesce(e.run_id, '') AS claimed_run_id, count(*) AS record_count,
           count(*) FILTER (malformed) AS malformed_count, count(DISTINCT flight_id) AS flight_count,
           min(kafka_timestamp_ms) AS first_ms, max(kafka_timestamp_ms) AS last_ms
    FROM raw_envelopes JOIN event_parse e USING (raw_key) ANTI JOIN listed_keys USING (raw_key)
    GROUP BY ALL
)
