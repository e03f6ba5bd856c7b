WITH f AS (SELECT DISTINCT stage_id, flight.* FROM staged_rows WHERE flight IS NOT NULL),
d AS (SELECT DISTINCT stage_id, delay.* FROM staged_rows WHERE delay IS NOT NULL),
p AS (SELECT DISTINCT stage_id, passenger.* FROM staged_rows WHERE passenger IS NOT NULL),
r AS (SELECT DISTINCT stage_id, rejection.* FROM staged_rows WHERE rejection IS NOT NULL),
verdicts AS (
    SELECT stage_id, 'flights' AS table_name,
           flight_id IS NULL OR source_run_id IS NULL OR flight_number IS NULL OR flight_date IS NULL
               OR origin IS NULL OR dest IS NULL OR scheduled_dep IS NULL OR f.status IS NULL
               OR last_event_at IS NULL OR last_event_id IS NULL AS not_null,
           count(flight_id) OVER (PARTITION BY stage_id, flight_id) > 1
               OR count(source_run_id || flight_number || flight_date::VARCHAR)
                   OVER (PARTITION BY stage_id, source_run_id, flight_number, flight_date) > 1 AS "unique",
           source_run_id IS NOT NULL AND source_run_id NOT IN (SELECT run_id FROM load_runs) AS foreign_key,
           f.status NOT IN ('scheduled', 'delayed', 'departed') AS status,
           NOT regexp_full_match(origin, '[A-Z]{3}') OR NOT regexp_full_match(dest, '[A-Z]{3}')
               AS airport_code,
           origin = dest AS same_airport,
           flight_date <> make_timestamp(epoch_us(scheduled_dep))::DATE AS service_date,
           (f.status = 'departed') <> (actual_dep IS NOT NULL) AS departure
    FROM f
    UNION ALL BY NAME
    SELECT stage_id, 'delays' AS table_name,
           delay_id IS NULL OR flight_id IS NULL OR delay_min IS NULL OR reason IS NULL
               OR occurred_at IS NULL AS not_null,
           count(delay_id) OVER (PARTITION BY stage_id, delay_id) > 1
               OR flight_id IS NOT NULL
               AND count(occurred_at) OVER (PARTITION BY stage_id, flight_id, occurred_at) > 1 AS "unique",
           flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights) AND NOT EXISTS (
               FROM f WHERE f.stage_id = d.stage_id AND f.flight_id = d.flight_id) AS foreign_key,
           delay_min NOT BETWEEN 0 AND 1440 AS delay_range
    FROM d
    UNION ALL BY NAME
    SELECT stage_id, 'passengers' AS table_name,
           pax_id IS NULL OR flight_id IS NULL OR checkin_time IS NULL AS not_null,
           count(pax_id) OVER (PARTITION BY stage_id, pax_id) > 1 AS "unique",
           flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights) AND NOT EXISTS (
               FROM f WHERE f.stage_id = p.stage_id AND f.flight_id = p.flight_id) AS foreign_key
    FROM p
    UNION ALL BY NAME
    SELECT stage_id, 'rejected_events' AS table_name,
           rejection_id IS NULL OR run_id IS NULL OR raw_key IS NULL OR reason IS NULL AS not_null,
           count(rejection_id) OVER (PARTITION BY stage_id, rejection_id) > 1
               OR count(run_id || raw_key) OVER (PARTITION BY stage_id, run_id, raw_key) > 1 AS "unique",
           run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM load_runs) AS foreign_key
    FROM r
)
SELECT stage_id, table_name, rule_name, count(*) AS bad_rows
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (stage_id, table_name)) INTO NAME rule_name VALUE broken)
WHERE broken
GROUP BY ALL
