WITH RECURSIVE legs AS (
    SELECT DISTINCT origin, dest FROM flights WHERE origin <> dest
), trips AS (
    SELECT origin, dest, 1 AS leg_count FROM legs
    UNION
    SELECT t.origin, l.dest, leg_count + 1
    FROM trips t JOIN legs l ON l.origin = t.dest
    WHERE leg_count < (SELECT count(DISTINCT origin) FROM legs)
)
SELECT origin AS from_code, dest AS to_code, min(leg_count) AS min_legs
FROM trips
WHERE origin <> dest
GROUP BY ALL
