-- Case-insensitive groups of zone_name, spelled by their smallest spelling.
WITH g AS (SELECT lower(zone_name) AS k, min(zone_name) AS zone_name FROM raw_export WHERE zone_name IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY zone_name, k))::INT AS zone_id, zone_name FROM g
