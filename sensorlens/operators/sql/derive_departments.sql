-- Case-insensitive groups of department_name, spelled by their smallest spelling.
WITH g AS (SELECT lower(department_name) AS k, min(department_name) AS department_name FROM raw_export WHERE department_name IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY department_name, k))::INT AS department_id, department_name FROM g
