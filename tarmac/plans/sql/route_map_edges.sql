-- uses: flight_board
SELECT origin, dest, count(*) AS flight_count, count(*) FILTER (status = 'departed') AS departed_count,
       sum(passenger_count)::BIGINT AS passenger_count,
       o.city AS origin_city, o.lon AS origin_lon, o.lat AS origin_lat,
       d.city AS dest_city, d.lon AS dest_lon, d.lat AS dest_lat
FROM flight_board LEFT JOIN airports o ON o.code = origin LEFT JOIN airports d ON d.code = dest
GROUP BY ALL
