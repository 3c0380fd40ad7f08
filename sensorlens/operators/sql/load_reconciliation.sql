-- Reconciliation of the raw export load.
WITH s AS (
    SELECT *, CASE WHEN regexp_matches(observed_at, '^\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(observed_at, '%Y %b %d %I:%M:%S %p') WHEN regexp_matches(observed_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S') END AS parsed_at FROM raw_export
),
f AS (
    SELECT *, station_code IS NULL OR sensor_code IS NULL OR observed_value IS NULL OR unit IS NULL OR parsed_at IS NULL AS rej
    FROM s
),
kept AS (SELECT count(*) AS k FROM (SELECT DISTINCT station_code, sensor_code, parsed_at, observed_value, unit FROM f WHERE NOT rej))
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE rej) AS rejected_rows,
       count(*) FILTER (WHERE rej AND observed_at IS NOT NULL AND parsed_at IS NULL) AS bad_time_rows,
       count(*) FILTER (WHERE rej AND observed_at IS NULL) AS null_time_rows,
       (SELECT k FROM kept) AS kept_rows, count(*) FILTER (WHERE NOT rej) - (SELECT k FROM kept) AS surplus_rows
FROM f
