-- Readings outside the interquartile fences of their series over the whole period.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
f AS (SELECT * FROM obs WHERE value IS NOT NULL),
st AS (SELECT station_id, sensor_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
       FROM f GROUP BY station_id, sensor_id)
SELECT f.reading_id, f.station_id, s.station_name, f.sensor_id, se.sensor_name, f.observed_at, f.value,
       CASE WHEN f.value < st.q1 - 1.5 * (st.q3 - st.q1) THEN 'low' ELSE 'high' END AS label,
       round((st.q1)::DECIMAL(38, 9), 2)::DOUBLE AS q1, round((st.q3)::DECIMAL(38, 9), 2)::DOUBLE AS q3, round((st.q3 - st.q1)::DECIMAL(38, 9), 2)::DOUBLE AS iqr,
       round((st.q1 - 1.5 * (st.q3 - st.q1))::DECIMAL(38, 9), 2)::DOUBLE AS lower_fence, round((st.q3 + 1.5 * (st.q3 - st.q1))::DECIMAL(38, 9), 2)::DOUBLE AS upper_fence
FROM f JOIN st USING (station_id, sensor_id)
LEFT JOIN stations s USING (station_id) LEFT JOIN sensors se USING (sensor_id)
WHERE f.value < st.q1 - 1.5 * (st.q3 - st.q1) OR f.value > st.q3 + 1.5 * (st.q3 - st.q1)
