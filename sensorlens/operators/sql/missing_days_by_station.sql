-- Per station in the feed, days of 2025-01-01..2025-10-31 without its readings.
WITH st AS (SELECT DISTINCT station_id FROM readings),
cal AS (SELECT d.day::DATE AS day FROM range(DATE '2025-01-01', DATE '2025-11-01', INTERVAL 1 DAY) d(day)),
seen AS (SELECT DISTINCT station_id, observed_at::DATE AS day FROM readings)
SELECT st.station_id, cal.day FROM st CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.station_id = st.station_id AND seen.day = cal.day)
