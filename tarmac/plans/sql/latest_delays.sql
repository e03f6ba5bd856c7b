SELECT flight_id, delay_min, reason AS delay_reason
FROM delays
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY occurred_at DESC, delay_id DESC) = 1
