WITH m AS (
  SELECT station_id, sensor_id, observed_at, avg(value) AS value FROM (SELECT DISTINCT * FROM logger_readings)
  WHERE value BETWEEN 0 AND 40 AND sensor_id IN ('0137', '0142') GROUP BY ALL)
SELECT s.station_id, s.observed_at, s.value, f.observed_at AS first_at, f.value AS first_value,
  epoch_us(s.observed_at - f.observed_at) / 6e7 AS age_minutes, s.value - f.value AS difference
FROM (SELECT * FROM m WHERE sensor_id = '0142') s
LEFT JOIN (SELECT * FROM m WHERE sensor_id = '0137') f ON f.station_id = s.station_id AND f.observed_at = (
  SELECT max(observed_at) FROM m p WHERE p.sensor_id = '0137' AND p.station_id = s.station_id
    AND p.observed_at BETWEEN s.observed_at - INTERVAL 60 MINUTE AND s.observed_at)
