-- uses: event_dedup
SELECT run_id, flight_id, event_at AS occurred_at,
       sha256('{"flight_id":' || to_json(flight_id)::VARCHAR || ',"event_at":"'
           || strftime(make_timestamp(epoch_us(event_at)), '%Y-%m-%dT%H:%M:%S.%gZ') || '"}') AS delay_id,
       delay_min, coalesce(reason, 'unspecified') AS reason
FROM event_dedup
WHERE event_type = 'flight_delay'
