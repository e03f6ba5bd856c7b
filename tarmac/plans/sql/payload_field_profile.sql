-- uses: payload_objects
SELECT member_name,
       CASE json_type(document, '/' || replace(replace(member_name, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count, min(raw_key) AS first_raw_key,
       member_name IN ('schema_version', 'run_id', 'event_id', 'event_type', 'flight_id',
           'flight_number', 'timestamp', 'origin', 'dest', 'scheduled_dep', 'actual_dep',
           'delay_min', 'reason', 'gate', 'pax_id') AS is_known
FROM (SELECT raw_key, document, unnest(json_keys(document)) AS member_name FROM payload_objects)
GROUP BY ALL
