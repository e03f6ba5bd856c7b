SELECT * EXCLUDE (text)
FROM (
    SELECT unnest(['port', 'ZQX1', 'ÉLOW', 'qwz qbf', 'q.z', 'undefined']) AS search_term,
           flight_id, flight_number, origin, dest, o.city AS origin_city, d.city AS dest_city,
           concat(flight_number, ' ', origin, ' ', dest, ' ', o.city, ' ', d.city) AS text
    FROM flights LEFT JOIN airports o ON o.code = origin LEFT JOIN airports d ON d.code = dest
)
WHERE contains(lower(text), lower(search_term))
