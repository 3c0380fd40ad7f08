-- Distinct station attributes with their number of versions per code.
WITH m AS (SELECT lower(municipality_name) AS k, min(municipality_name) AS canon FROM raw_export
           WHERE municipality_name IS NOT NULL GROUP BY 1),
d AS (
    SELECT DISTINCT r.station_code AS station_id, r.station_name, m.canon AS municipality_name, r.latitude, r.longitude
    FROM raw_export r JOIN m ON m.k = lower(r.municipality_name)
    WHERE r.station_code IS NOT NULL AND r.station_name IS NOT NULL AND r.latitude IS NOT NULL AND r.longitude IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY station_id) AS versions FROM d
