WITH t AS (SELECT DISTINCT municipality_id, station_id, observed_at FROM readings JOIN stations USING (station_id)),
s AS (SELECT municipality_id, station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS a, observed_at AS b FROM t),
g AS (SELECT * FROM s WHERE b - a > INTERVAL 3 HOUR)
SELECT x.municipality_id, x.station_id AS station_a, y.station_id AS station_b,
  greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end,
  epoch_us(least(x.b, y.b) - greatest(x.a, y.a)) / 3.6e9 AS overlap_hours,
  epoch_us(least(x.b, y.b) - greatest(x.a, y.a)) / epoch_us(greatest(x.b, y.b) - least(x.a, y.a)) AS shared
FROM g x JOIN g y ON x.municipality_id = y.municipality_id AND x.station_id < y.station_id AND x.a < y.b AND y.a < x.b
