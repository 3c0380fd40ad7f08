-- Each station's daily anomaly against the median anomaly of stations within 50 km.
WITH o AS (SELECT DISTINCT reading_id, station_id, sensor_id, observed_at, value, unit FROM readings
           WHERE value BETWEEN 0 AND 40 AND station_id IN (SELECT station_id FROM stations)),
d AS (SELECT station_id, sensor_id, observed_at::DATE AS day, avg(value) AS day_mean FROM o GROUP BY ALL),
a AS (SELECT *, day_mean - avg(day_mean) OVER (PARTITION BY station_id, sensor_id) AS anomaly FROM d),
n AS (SELECT x.station_id, y.station_id AS other FROM stations x JOIN stations y ON x.station_id <> y.station_id
      WHERE 6371 * 2 * asin(sqrt(least(1, sin(radians(y.latitude - x.latitude) / 2) ^ 2
            + cos(radians(x.latitude)) * cos(radians(y.latitude)) * sin(radians(y.longitude - x.longitude) / 2) ^ 2))) <= 50)
SELECT a.station_id, a.sensor_id, a.day, a.day_mean, a.anomaly, count(*) AS neighbours,
       quantile_cont(b.anomaly, 0.5) AS neighbour_anomaly, a.anomaly - quantile_cont(b.anomaly, 0.5) AS departure
FROM a JOIN n USING (station_id) JOIN a b ON b.station_id = n.other AND b.sensor_id = a.sensor_id AND b.day = a.day
GROUP BY a.station_id, a.sensor_id, a.day, a.day_mean, a.anomaly
