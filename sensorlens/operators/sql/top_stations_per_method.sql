-- The ten stations with the most outliers under each method.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE value IS NOT NULL),
st AS (SELECT station_id, sensor_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM obs GROUP BY ALL),
f AS (SELECT 'range' AS method, station_id FROM obs WHERE value < 5 OR value > 35
      UNION ALL
      SELECT 'series_iqr', station_id FROM obs JOIN st USING (station_id, sensor_id)
      WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)),
c AS (SELECT method, station_id, count(*) AS outliers FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY method ORDER BY outliers DESC, station_id) AS rank FROM c)
SELECT method, rank, station_id, station_name, municipality_name, outliers
FROM r LEFT JOIN stations USING (station_id) LEFT JOIN municipalities USING (municipality_id)
WHERE rank <= 10 ORDER BY method, rank
