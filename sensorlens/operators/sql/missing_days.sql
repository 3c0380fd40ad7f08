-- Days of 2025-01-01..2025-10-31 without any reading.
SELECT d.day::DATE AS day FROM range(DATE '2025-01-01', DATE '2025-11-01', INTERVAL 1 DAY) d(day)
WHERE d.day::DATE NOT IN (SELECT DISTINCT observed_at::DATE FROM readings)
