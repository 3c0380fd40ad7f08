-- Outliers per station, month and method, with the change from the previous month with data.
WITH obs AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings WHERE value IS NOT NULL),
st AS (SELECT station_id, sensor_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
              avg(value) AS mean, stddev_samp(value) AS sd FROM obs GROUP BY ALL),
f AS (SELECT o.station_id, date_trunc('month', observed_at)::DATE AS month,
             [{'method': 'range', 'hit': value < 5 OR value > 35},
              {'method': 'series_iqr', 'hit': value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)},
              {'method': 'zscore', 'hit': coalesce(sd > 0 AND abs(value - mean) > 3 * sd, false)}] AS methods
      FROM obs o JOIN st USING (station_id, sensor_id)),
e AS (SELECT station_id, month, unnest(methods) AS m FROM f),
c AS (SELECT station_id, month, m.method AS method, count(*) AS observations, count(*) FILTER (m.hit) AS flagged
      FROM e GROUP BY ALL)
SELECT station_id, station_name, month, method, observations, flagged, 100.0 * flagged / observations AS flagged_pct,
       flagged - lag(flagged) OVER w AS change,
       100.0 * flagged / observations - lag(100.0 * flagged / observations) OVER w AS change_pct
FROM c JOIN stations USING (station_id)
WINDOW w AS (PARTITION BY station_id, method ORDER BY month)
