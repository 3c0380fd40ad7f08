-- Days with readings per station and month, silent months included.
WITH months AS (SELECT DISTINCT date_trunc('month', observed_at)::DATE AS m FROM readings),
d AS (SELECT station_id, date_trunc('month', observed_at)::DATE AS m, count(DISTINCT observed_at::DATE) AS days
      FROM readings GROUP BY ALL)
SELECT s.station_id, s.station_name, year(m) AS year, month(m) AS month, coalesce(days, 0) AS days_with_data,
       day(last_day(m)) AS expected_days, day(last_day(m)) - coalesce(days, 0) AS missing_days,
       100.0 * coalesce(days, 0) / day(last_day(m)) AS coverage_pct
FROM stations s CROSS JOIN months LEFT JOIN d USING (station_id, m)
