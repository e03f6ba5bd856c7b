SELECT origin, lead_bucket_min, count(*) AS booking_count,
       sum(count(*)) OVER (PARTITION BY origin ORDER BY lead_bucket_min DESC)
           / sum(count(*)) OVER (PARTITION BY origin) AS checked_in_share
FROM (
    SELECT origin, (epoch_us(scheduled_dep) - epoch_us(checkin_time)) / 60000000 AS minutes,
           least(greatest(floor(minutes / 30) * 30, -30), 1440)::INTEGER AS lead_bucket_min
    FROM passengers JOIN flights USING (flight_id)
)
GROUP BY origin, lead_bucket_min
