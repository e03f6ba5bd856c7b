-- uses: event_dedup
WITH RECURSIVE links AS (
    SELECT run_id, a.raw_key AS here, b.raw_key AS there
    FROM accepted_records a JOIN accepted_records b USING (run_id, event_id)
    UNION
    SELECT a.run_id, a.raw_key, b.raw_key
    FROM accepted_records a JOIN accepted_records b
      ON a.run_id = b.run_id AND a.event_type = b.event_type AND a.flight_id = b.flight_id
     AND a.event_at = b.event_at AND a.pax_id IS NOT DISTINCT FROM b.pax_id
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.run_id, r.here, l.there FROM reach r JOIN links l ON l.run_id = r.run_id AND l.here = r.there
)
SELECT r.run_id, here AS raw_key, min(there) AS cluster_key, count(*) AS cluster_size,
       count(k.raw_key) AS kept_count, count(*) FILTER (k.raw_key = here) > 0 AS is_kept
FROM reach r LEFT JOIN event_dedup k ON k.run_id = r.run_id AND k.raw_key = r.there
GROUP BY r.run_id, here
HAVING count(*) > 1
