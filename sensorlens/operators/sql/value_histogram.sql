-- Equal-width histogram of values in 50 bins.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
v AS (SELECT value FROM obs WHERE value IS NOT NULL),
b AS (SELECT min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 50.0 AS w FROM v),
binned AS (
    SELECT CASE WHEN b.w > 0 THEN least(floor((value - b.lo) / b.w)::INT + 1, 50) ELSE 1 END AS bin
    FROM v, b
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT g.bin::INT AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper, coalesce(c.c, 0) AS count
FROM range(1, 51) g(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = g.bin
