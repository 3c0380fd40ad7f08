-- Series instants holding more than one observation.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings)
SELECT station_id, sensor_id, observed_at, count(*) AS n,
       list_sort(list_distinct(list(value) FILTER (WHERE value IS NOT NULL))) AS "values",
       max(value) - min(value) AS value_range
FROM obs GROUP BY station_id, sensor_id, observed_at HAVING count(*) > 1
