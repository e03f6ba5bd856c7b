-- uses: flight_state_fold, passenger_checkins
WITH RECURSIVE links AS (
    SELECT a.source_run_id AS here, b.source_run_id AS there
    FROM flight_state_fold a JOIN flight_state_fold b USING (flight_id)
    UNION
    SELECT a.run_id, b.run_id FROM passenger_checkins a JOIN passenger_checkins b USING (pax_id)
), reach AS (
    SELECT run_id, run_id AS there FROM run_manifests
    UNION
    SELECT r.run_id, l.there FROM reach r JOIN links l ON l.here = r.there
)
SELECT run_id, group_id, group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY created_at, run_id) AS load_position
FROM (SELECT run_id, min(there) AS group_id, count(*) AS group_size FROM reach GROUP BY run_id)
JOIN run_manifests USING (run_id)
