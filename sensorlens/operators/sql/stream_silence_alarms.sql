WITH a AS (SELECT station_id, loaded_at, max(least(observed_at, loaded_at)) AS t FROM readings GROUP BY ALL),
k AS (SELECT *, max(t) OVER (PARTITION BY station_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known FROM a),
s AS (
  SELECT station_id, loaded_at AS signal, lead(loaded_at) OVER w AS following, epoch_us(loaded_at - lag(loaded_at) OVER w) AS us
  FROM k WHERE known IS NULL OR t > known WINDOW w AS (PARTITION BY station_id ORDER BY loaded_at)),
u AS (
  SELECT *, CASE WHEN count(us) OVER w = 21 THEN median(us) OVER w END AS usual
  FROM s WINDOW w AS (PARTITION BY station_id ORDER BY signal ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)),
d AS (SELECT *, signal + to_microseconds(CAST(3 * usual AS BIGINT)) AS deadline FROM u WHERE usual IS NOT NULL)
SELECT station_id, signal AS last_signal, usual / 6e7 AS usual_minutes, deadline AS raised_at, following AS resumed_at
FROM d WHERE (following IS NULL OR following > deadline) AND deadline < (SELECT max(loaded_at) FROM readings)
