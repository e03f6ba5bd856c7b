SELECT source_run_id, count(DISTINCT flight_id) AS route_count,
       count(DISTINCT (origin, dest)) AS pair_count, count(DISTINCT code) AS airport_count,
       count(DISTINCT code) FILTER (city IS NULL) AS unknown_airports,
       list_sort(list(DISTINCT code)) AS airport_codes
FROM (SELECT *, unnest([origin, dest]) AS code FROM flights) LEFT JOIN airports USING (code)
GROUP BY source_run_id
