-- uses: payload_objects, listed_keys
WITH bars AS (
    SELECT run_id,
           unnest(['passenger_checkin', 'flight_delay', 'flight_scheduled', 'gate_change',
                   'flight_departed']) AS event_type,
           unnest([1, 2, 3, 4, 5]) AS display_order,
           unnest(['Check-ins', 'Delays', 'Scheduled', 'Gate changes', 'Departures']) AS label
    FROM run_manifests
), sent AS (
    SELECT run_id, raw_key, document ->> 'event_type' AS event_type
    FROM listed_keys JOIN payload_objects USING (raw_key)
    WHERE (document ->> 'run_id') = run_id
)
SELECT run_id, event_type, display_order, label, count(raw_key) AS event_count
FROM bars LEFT JOIN sent USING (run_id, event_type)
GROUP BY ALL
