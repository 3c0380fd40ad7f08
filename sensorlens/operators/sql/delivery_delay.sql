SELECT station_id, CAST(observed_at AS DATE) AS day, count(*) AS observations, median(d) AS median_minutes, max(d) AS max_minutes
FROM (
  SELECT station_id, observed_at, epoch_us(min(loaded_at) - observed_at) / 6e7 AS d
  FROM readings GROUP BY reading_id, station_id, sensor_id, observed_at, value, unit)
GROUP BY ALL
