-- Days with readings per month against the month's length.
SELECT year(observed_at)::INT AS year, month(observed_at)::INT AS month, count(DISTINCT observed_at::DATE) AS days_with_data,
       day(last_day(min(observed_at)::DATE))::INT AS expected_days,
       day(last_day(min(observed_at)::DATE)) - count(DISTINCT observed_at::DATE) AS missing_days,
       100.0 * count(DISTINCT observed_at::DATE) / day(last_day(min(observed_at)::DATE)) AS coverage_pct
FROM readings GROUP BY 1, 2
