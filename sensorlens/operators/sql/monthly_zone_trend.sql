-- Monthly mean per zone of department 'sierra alta' in 2025, with the change from the previous month.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
loc AS (
    SELECT o.*, m.municipality_id, z.zone_id, z.zone_name, d.department_name
    FROM obs o JOIN stations s USING (station_id) JOIN municipalities m ON m.municipality_id = s.municipality_id
    JOIN zones z ON z.zone_id = m.zone_id JOIN departments d ON d.department_id = m.department_id
),
mo AS (
    SELECT zone_name, year(observed_at)::INT AS year, month(observed_at)::INT AS month, avg(value) AS mv,
           count(*) AS n, count(DISTINCT station_id) AS stations
    FROM loc WHERE lower(department_name) = 'sierra alta'
         AND observed_at >= TIMESTAMP '2025-01-01' AND observed_at < TIMESTAMP '2026-01-01'
    GROUP BY ALL
),
p AS (SELECT *, lag(mv) OVER (PARTITION BY zone_name ORDER BY year, month) AS pv FROM mo)
SELECT zone_name, year, month, strftime(make_date(year, month, 1), '%B') AS month_name, round((mv)::DECIMAL(38, 9), 3)::DOUBLE AS mean_value,
       n, stations, round((pv)::DECIMAL(38, 9), 3)::DOUBLE AS prev_mean, round((mv - pv)::DECIMAL(38, 9), 3)::DOUBLE AS change,
       CASE WHEN pv IS NULL THEN '→' WHEN mv > pv THEN '↑' WHEN mv < pv THEN '↓' ELSE '→' END AS trend
FROM p
