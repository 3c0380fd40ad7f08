WITH a AS (
  SELECT station_id, loaded_at, max(least(observed_at, loaded_at)) AS t FROM readings
  WHERE loaded_at <= TIMESTAMP '2025-06-08 00:00:00' GROUP BY ALL),
k AS (SELECT *, max(t) OVER (PARTITION BY station_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known FROM a),
s AS (
  SELECT station_id, loaded_at AS signal, epoch_us(loaded_at - lag(loaded_at) OVER w) / 6e7 AS minutes
  FROM k WHERE known IS NULL OR t > known WINDOW w AS (PARTITION BY station_id ORDER BY loaded_at)),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY signal DESC) AS n FROM s),
u AS (
  SELECT station_id, max(signal) AS last_signal, CASE WHEN count(minutes) = 21 THEN median(minutes) END AS usual
  FROM r WHERE n <= 21 GROUP BY station_id),
v AS (SELECT *, epoch_us(TIMESTAMP '2025-06-08 00:00:00' - last_signal) / 6e7 AS silent FROM u)
SELECT station_id, last_signal, silent AS silent_minutes, usual AS usual_minutes, silent / usual AS silence_ratio, silent / usual > 3 AS stale
FROM (SELECT DISTINCT station_id FROM stations) LEFT JOIN v USING (station_id)
