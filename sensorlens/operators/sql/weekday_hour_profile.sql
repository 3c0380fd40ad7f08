-- Mean per zone, weekday and hour against the zone level, with moving means.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
loc AS (
    SELECT o.*, m.municipality_id, z.zone_id, z.zone_name, d.department_name
    FROM obs o JOIN stations s USING (station_id) JOIN municipalities m ON m.municipality_id = s.municipality_id
    JOIN zones z ON z.zone_id = m.zone_id JOIN departments d ON d.department_id = m.department_id
),
cells AS (
    SELECT zone_id, zone_name, dayofweek(observed_at)::INT AS weekday, hour(observed_at)::INT AS hour,
           avg(value) AS mean_value, count(*) AS n
    FROM loc GROUP BY ALL
),
z AS (
    SELECT *, avg(mean_value) OVER (PARTITION BY zone_id) AS zone_mean,
           stddev_samp(mean_value) OVER (PARTITION BY zone_id) AS zsd
    FROM cells
)
SELECT zone_id, zone_name, weekday, hour, mean_value, n, zone_mean, mean_value - zone_mean AS diff,
       CASE WHEN zsd <> 0 THEN (mean_value - zone_mean) / zsd END AS z,
       avg(mean_value) OVER (PARTITION BY zone_id, hour ORDER BY weekday ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS day_moving_mean,
       avg(mean_value) OVER (PARTITION BY zone_id, weekday ORDER BY hour ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS hour_moving_mean
FROM z
