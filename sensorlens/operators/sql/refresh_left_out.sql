-- Deliveries that came after the refresh horizon of their rollup bucket.
WITH o AS (SELECT reading_id, station_id, sensor_id, observed_at, value, unit, min(loaded_at) AS arrival,
                  max(loaded_at) AS latest, count(*) AS deliveries FROM readings GROUP BY ALL),
b AS (SELECT 'daily_series' AS rollup, observed_at::DATE AS bucket, station_id, sensor_id, NULL::INTEGER AS municipality_id,
             arrival > observed_at::DATE + INTERVAL 7 DAY AS late, latest, deliveries FROM o
      UNION ALL
      SELECT 'monthly_series', date_trunc('month', observed_at)::DATE, station_id, sensor_id, NULL,
             arrival > date_trunc('month', observed_at) + INTERVAL 3 MONTH, latest, deliveries FROM o
      UNION ALL
      SELECT 'daily_municipality', observed_at::DATE, NULL, NULL, s.municipality_id,
             arrival > observed_at::DATE + INTERVAL 7 DAY, latest, deliveries FROM o JOIN stations s USING (station_id))
SELECT rollup, bucket, station_id, sensor_id, municipality_id, count(*) FILTER (late) AS observations,
       sum(deliveries) FILTER (late) AS deliveries, max(latest) FILTER (late) AS latest_arrival, bool_or(NOT late) AS stored
FROM b GROUP BY rollup, bucket, station_id, sensor_id, municipality_id HAVING count(*) FILTER (late) > 0
