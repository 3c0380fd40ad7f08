-- Readings outside the interquartile fences of their station and month (sensors pooled).
WITH obs AS (
    SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings
),
f AS (
    SELECT o.*, s.station_name, year(o.observed_at) AS y, month(o.observed_at) AS m
    FROM obs o JOIN stations s USING (station_id)
    WHERE o.value IS NOT NULL
),
st AS (
    SELECT station_id, y, m,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           avg(value) AS mean_value, stddev_samp(value) AS sd
    FROM f GROUP BY station_id, y, m
)
SELECT f.reading_id, f.station_id, f.station_name, f.sensor_id, se.sensor_name, f.observed_at, f.value,
       CASE WHEN f.value < st.q1 - 1.5 * (st.q3 - st.q1) THEN 'low' ELSE 'high' END AS label,
       st.q1, st.q3,
       round((st.q1 - 1.5 * (st.q3 - st.q1))::DECIMAL(38, 9), 3)::DOUBLE AS lower_fence,
       round((st.q3 + 1.5 * (st.q3 - st.q1))::DECIMAL(38, 9), 3)::DOUBLE AS upper_fence,
       round(st.mean_value::DECIMAL(38, 9), 3)::DOUBLE AS mean_value,
       st.sd AS stddev
FROM f JOIN st USING (station_id, y, m)
LEFT JOIN sensors se USING (sensor_id)
WHERE f.value < st.q1 - 1.5 * (st.q3 - st.q1) OR f.value > st.q3 + 1.5 * (st.q3 - st.q1)
