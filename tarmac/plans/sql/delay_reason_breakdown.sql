-- uses: flight_board
SELECT origin, delay_reason AS reason, count(*) AS flight_count, sum(delay_min)::BIGINT AS delay_minutes,
       sum(delay_min * passenger_count)::BIGINT AS passenger_minutes,
       (row_number() OVER (PARTITION BY origin ORDER BY sum(delay_min) DESC, delay_reason))::INTEGER
           AS reason_rank
FROM flight_board
WHERE delay_min IS NOT NULL
GROUP BY origin, delay_reason
