-- uses: payload_objects
SELECT run_id, list_position::INTEGER AS list_position, l.raw_key,
       document ->> 'event_id' AS event_id, document ->> 'event_type' AS event_type,
       document ->> 'flight_id' AS flight_id, document ->> 'flight_number' AS flight_number,
       document ->> 'timestamp' AS timestamp_text, document ->> 'gate' AS gate,
       document ->> 'pax_id' AS pax_id, truncated
FROM (
    SELECT run_id, len(raw_keys) > 500 AS truncated, unnest(raw_keys) AS raw_key,
           generate_subscripts(raw_keys, 1) AS list_position
    FROM run_manifests
) l
LEFT JOIN payload_objects e ON e.raw_key = l.raw_key
WHERE list_position <= 500
QUALIFY bool_and(e.raw_key IS NOT NULL) OVER (PARTITION BY run_id ORDER BY l.list_position)
    AND document IS NOT NULL
