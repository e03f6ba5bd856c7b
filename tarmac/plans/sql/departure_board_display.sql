-- uses: latest_delays
SELECT flight_id, row_number() OVER (ORDER BY scheduled_dep, flight_id) AS departure_position,
       flight_number, status, left(source_run_id, 8) AS run_label,
       strftime(make_timestamp(epoch_us(scheduled_dep)), '%b %-d, %Y') AS date_label,
       strftime(make_timestamp(epoch_us(scheduled_dep)), '%H:%M') AS scheduled_label,
       strftime(make_timestamp(epoch_us(coalesce(actual_dep, scheduled_dep))), '%H:%M') AS departure_label,
       coalesce(nullif(gate, ''), '—') AS gate_label,
       '+' || coalesce(delay_min, 0) || ' min' AS delay_label,
       coalesce(nullif(replace(delay_reason, '_', ' '), ''), 'none') AS reason_label
FROM flights LEFT JOIN latest_delays USING (flight_id)
