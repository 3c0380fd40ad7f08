-- Box-plot figures per station.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings),
f AS (SELECT station_id, value FROM obs WHERE value IS NOT NULL),
st AS (
    SELECT station_id, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, avg(value) AS mean_value
    FROM f GROUP BY station_id
)
SELECT st.station_id, st.n, st.q1, st.median, st.q3, st.mean_value,
       min(f.value) FILTER (WHERE f.value >= st.q1 - 1.5 * (st.q3 - st.q1) AND f.value <= st.q3 + 1.5 * (st.q3 - st.q1)) AS whisker_low,
       max(f.value) FILTER (WHERE f.value >= st.q1 - 1.5 * (st.q3 - st.q1) AND f.value <= st.q3 + 1.5 * (st.q3 - st.q1)) AS whisker_high,
       count(*) FILTER (WHERE f.value < st.q1 - 1.5 * (st.q3 - st.q1) OR f.value > st.q3 + 1.5 * (st.q3 - st.q1)) AS beyond
FROM st JOIN f USING (station_id)
GROUP BY st.station_id, st.n, st.q1, st.median, st.q3, st.mean_value
