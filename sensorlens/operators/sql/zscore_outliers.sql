-- Readings more than three sample deviations from their series mean.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
f AS (SELECT * FROM obs WHERE value IS NOT NULL),
st AS (SELECT station_id, sensor_id, avg(value) AS mean_value, stddev_samp(value) AS sd FROM f GROUP BY ALL)
SELECT f.reading_id, f.station_id, f.sensor_id, f.observed_at, f.value, st.mean_value, st.sd AS stddev,
       (f.value - st.mean_value) / st.sd AS z,
       CASE WHEN (f.value - st.mean_value) / st.sd < 0 THEN 'low' ELSE 'high' END AS label
FROM f JOIN st USING (station_id, sensor_id)
WHERE st.sd IS NOT NULL AND st.sd > 0 AND abs((f.value - st.mean_value) / st.sd) > 3
