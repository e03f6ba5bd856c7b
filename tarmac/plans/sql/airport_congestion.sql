WITH times AS (
    SELECT flight_id, origin, scheduled_dep, epoch_us(scheduled_dep) AS due, epoch_us(actual_dep) AS gone
    FROM flights
)
SELECT f.flight_id, f.origin, f.scheduled_dep,
       count(*) FILTER (f.due - o.due BETWEEN 1 AND 3600000000) AS scheduled_before,
       count(*) FILTER (f.due - o.gone BETWEEN 1 AND 3600000000) AS departed_before,
       avg((o.gone - o.due) / 60000000) FILTER (f.due - o.gone BETWEEN 1 AND 3600000000) AS avg_late_min
FROM times f LEFT JOIN times o ON o.origin = f.origin AND o.flight_id <> f.flight_id
GROUP BY ALL
