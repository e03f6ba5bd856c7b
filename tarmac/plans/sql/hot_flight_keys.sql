-- uses: event_parse
SELECT flight_id, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM event_parse
WHERE flight_id IS NOT NULL
GROUP BY flight_id
QUALIFY approx_count * 200 >= total_count
