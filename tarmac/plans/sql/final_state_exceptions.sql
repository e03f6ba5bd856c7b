SELECT flight_id, source_run_id, status, gate,
       concat_ws(';',
           CASE WHEN status <> 'departed' THEN 'not_departed' END,
           CASE WHEN actual_dep IS NULL THEN 'no_actual_dep' END,
           CASE WHEN gate IS NULL OR NOT regexp_full_match(gate, 'B[0-9]+') THEN 'bad_gate' END,
           CASE WHEN flight_date <> make_timestamp(epoch_us(scheduled_dep))::DATE THEN 'wrong_date' END
       ) AS problems
FROM flights
WHERE problems <> ''
