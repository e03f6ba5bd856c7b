SELECT flight_id, occurred_at, row_number() OVER reports AS report_no, delay_min,
       delay_min::BIGINT - lag(delay_min) OVER reports AS change_min,
       reason <> lag(reason) OVER reports AS reason_changed,
       delay_min - (epoch_us(actual_dep) - epoch_us(scheduled_dep)) / 60000000 AS error_min
FROM delays LEFT JOIN flights USING (flight_id)
WINDOW reports AS (PARTITION BY flight_id ORDER BY occurred_at, delay_id)
