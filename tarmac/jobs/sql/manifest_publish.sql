-- uses: live_fields
SELECT run_id, count(*) AS producer_count, count(DISTINCT event_id) AS unique_event_count,
       producer_count - unique_event_count AS expected_duplicates, 0::BIGINT AS expected_rejected,
       count(DISTINCT flight_id) AS expected_flights,
       count(DISTINCT event_id) FILTER (event_type = 'flight_delay') AS expected_delays,
       count(DISTINCT pax_id) FILTER (event_type = 'passenger_checkin') AS expected_passengers,
       list(raw_key ORDER BY raw_key) AS raw_keys,
       list_sort(list_distinct(list(flight_id))) AS flight_ids
FROM live_fields ANTI JOIN run_manifests USING (run_id)
WHERE regexp_full_match(run_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
GROUP BY run_id
