-- Days on which a series' most frequent interval differs from that of its previous day with intervals.
WITH t AS (SELECT DISTINCT station_id, sensor_id, observed_at FROM logger_readings),
i AS (SELECT *, epoch_us(observed_at) - lag(epoch_us(observed_at)) OVER (PARTITION BY station_id, sensor_id ORDER BY observed_at) AS us FROM t),
c AS (SELECT station_id, sensor_id, observed_at::DATE AS day, us, count(*) AS n FROM i WHERE us <= 10800000000 GROUP BY ALL),
m AS (SELECT station_id, sensor_id, day, us / 6e7 AS minutes, sum(n) OVER d AS intervals FROM c
      WINDOW d AS (PARTITION BY station_id, sensor_id, day)
      QUALIFY row_number() OVER (PARTITION BY station_id, sensor_id, day ORDER BY n DESC, us) = 1),
p AS (SELECT *, lag(day) OVER w AS previous_day, lag(minutes) OVER w AS previous_minutes FROM m
      WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY day))
SELECT station_id, sensor_id, day, previous_day, previous_minutes, minutes, intervals FROM p WHERE minutes <> previous_minutes
