SELECT CASE grouping(origin, dest, flight_date) WHEN 0 THEN 'day' WHEN 1 THEN 'route'
           WHEN 3 THEN 'origin' ELSE 'all' END AS level_name,
       origin, dest, flight_date, count(*) AS flight_count, count(late) AS departed_count,
       count(*) FILTER (late < 15) AS on_time_count,
       on_time_count / nullif(departed_count, 0) AS on_time_rate,
       avg(late) AS avg_late_min, max(late) AS max_late_min
FROM (SELECT *, (epoch_us(actual_dep) - epoch_us(scheduled_dep)) / 60000000 AS late FROM flights)
GROUP BY ROLLUP (origin, dest, flight_date)
HAVING count(*) > 0
