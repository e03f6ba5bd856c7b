-- uses: listed_keys, event_parse
SELECT run_id, raw_key, reasons = '' AS eligible, reasons
FROM (
    SELECT l.run_id, raw_key,
           concat_ws(';',
               if(NOT malformed, NULL, 'malformed_json'),
               if(schema_version = '1', NULL, 'unsupported_schema'),
               if(e.run_id = l.run_id, NULL, 'run_id_mismatch'),
               if(length(event_id) BETWEEN 1 AND 128, NULL, 'invalid_event_id'),
               if(length(flight_id) BETWEEN 1 AND 128, NULL, 'invalid_flight_id'),
               if(length(flight_number) BETWEEN 1 AND 128, NULL, 'invalid_flight_number'),
               if(event_type IN ('flight_scheduled', 'flight_delay', 'gate_change',
                   'passenger_checkin', 'flight_departed'), NULL, 'unknown_event_type'),
               if(regexp_full_match(origin, '[A-Z]{3}') AND regexp_full_match(dest, '[A-Z]{3}')
                   AND origin <> dest, NULL, 'invalid_route'),
               if(event_at IS NOT NULL, NULL, 'invalid_timestamp'),
               if(scheduled_at IS NOT NULL, NULL, 'invalid_scheduled_dep'),
               if(event_type <> 'flight_delay' OR delay_min BETWEEN 0 AND 1440, NULL, 'invalid_delay_min'),
               if(event_type <> 'flight_departed' OR actual_at = event_at, NULL, 'invalid_actual_dep'),
               if(event_type <> 'passenger_checkin' OR length(pax_id) <= 200, NULL, 'invalid_pax_id'),
               if(event_type <> 'gate_change' OR gate IS NOT NULL, NULL, 'missing_gate')
           ) AS reasons
    FROM listed_keys l JOIN event_parse e USING (raw_key)
)
