-- Observation documents as flat typed rows.
SELECT coalesce(json_extract_string(body, '$._id."$oid"'), CASE WHEN json_type(body, '$._id') = 'VARCHAR' THEN json_extract_string(body, '$._id') END) AS doc_id,
       coalesce(try_strptime(json_extract_string(body, '$.observed_at."$date"'), '%Y-%m-%dT%H:%M:%S.%gZ'),
                CASE WHEN json_type(body, '$.observed_at') = 'VARCHAR'
                     THEN try_strptime(json_extract_string(body, '$.observed_at'), '%Y-%m-%d %H:%M:%S') END) AS observed_at,
       CASE WHEN json_type(body, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(body, '$.value')::DOUBLE END AS value,
       CASE WHEN json_type(body, '$.unit') = 'VARCHAR' THEN json_extract_string(body, '$.unit') END AS unit, coalesce(json_extract_string(body, '$.station_id."$oid"'), CASE WHEN json_type(body, '$.station_id') = 'VARCHAR' THEN json_extract_string(body, '$.station_id') END) AS station_id, CASE WHEN json_type(body, '$.station_name') = 'VARCHAR' THEN json_extract_string(body, '$.station_name') END AS station_name,
       coalesce(json_extract_string(body, '$.sensor_id."$oid"'), CASE WHEN json_type(body, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(body, '$.sensor_id') END) AS sensor_id, CASE WHEN json_type(body, '$.sensor_name') = 'VARCHAR' THEN json_extract_string(body, '$.sensor_name') END AS sensor_name
FROM doc_exports WHERE collection = 'observations'
