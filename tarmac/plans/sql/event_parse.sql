-- uses: payload_objects
SELECT raw_key, malformed, schema_version, run_id, event_id, event_type,
       flight_id, flight_number,
       CASE WHEN regexp_full_match(timestamp, zoned_time)
           THEN try_cast(timestamp AS TIMESTAMPTZ) END AS event_at,
       origin, dest,
       CASE WHEN regexp_full_match(scheduled_dep, zoned_time)
           THEN try_cast(scheduled_dep AS TIMESTAMPTZ) END AS scheduled_at,
       CASE WHEN regexp_full_match(actual_dep, zoned_time)
           THEN try_cast(actual_dep AS TIMESTAMPTZ) END AS actual_at,
       CASE WHEN regexp_full_match(delay_min, '[0-9]+') THEN try_cast(delay_min AS INTEGER) END
           AS delay_min,
       reason, gate, pax_id
FROM (
    SELECT raw_key,
           payload IS NULL OR (document IS NULL AND NOT regexp_full_match(payload, '\s*')) AS malformed,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)' AS zoned_time,
           nullif(trim(document ->> 'schema_version', ' '), '') AS schema_version,
           nullif(trim(document ->> 'run_id', ' '), '') AS run_id,
           nullif(trim(document ->> 'event_id', ' '), '') AS event_id,
           nullif(trim(document ->> 'event_type', ' '), '') AS event_type,
           nullif(trim(document ->> 'flight_id', ' '), '') AS flight_id,
           nullif(trim(document ->> 'flight_number', ' '), '') AS flight_number,
           nullif(trim(document ->> 'timestamp', ' '), '') AS timestamp,
           nullif(trim(document ->> 'origin', ' '), '') AS origin,
           nullif(trim(document ->> 'dest', ' '), '') AS dest,
           nullif(trim(document ->> 'scheduled_dep', ' '), '') AS scheduled_dep,
           nullif(trim(document ->> 'actual_dep', ' '), '') AS actual_dep,
           nullif(trim(document ->> 'delay_min', ' '), '') AS delay_min,
           nullif(trim(document ->> 'reason', ' '), '') AS reason,
           nullif(trim(document ->> 'gate', ' '), '') AS gate,
           nullif(trim(document ->> 'pax_id', ' '), '') AS pax_id
    FROM payload_objects
)
