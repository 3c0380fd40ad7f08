-- Parsed time of every raw row and whether it was rejected.
SELECT station_code, sensor_code, observed_at AS observed_at_text, CASE WHEN regexp_matches(observed_at, '^\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') WHEN regexp_matches(observed_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S') END AS observed_at,
       (CASE WHEN regexp_matches(observed_at, '^\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') WHEN regexp_matches(observed_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S') END) IS NULL AS rejected
FROM raw_export
