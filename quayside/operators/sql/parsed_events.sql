-- Every topic message decoded into its broker position and 17 typed fields.
-- A value that is not one valid JSON object gives all fields NULL; a field
-- is NULL unless its JSON type matches (integers must be integral and fit).
SELECT
    partition AS msg_partition,
    "offset" AS msg_offset,
    CAST("timestamp" AS TIMESTAMP) AS msg_timestamp,
    CASE WHEN json_type(j, '$.sequence_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sequence_id') AS BIGINT) END AS sequence_id,
    CASE WHEN json_type(j, '$.container_id') = 'VARCHAR' THEN json_extract_string(j, '$.container_id') END AS container_id,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN json_type(j, '$.event_category') = 'VARCHAR' THEN json_extract_string(j, '$.event_category') END AS event_category,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.event_time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(json_extract_string(j, '$.event_time'), 'T', ' ') AS TIMESTAMP) END AS event_time,
    CASE WHEN json_type(j, '$.container_type') = 'VARCHAR' THEN json_extract_string(j, '$.container_type') END AS container_type,
    CASE WHEN json_type(j, '$.shipping_line') = 'VARCHAR' THEN json_extract_string(j, '$.shipping_line') END AS shipping_line,
    CASE WHEN json_type(j, '$.zone') = 'VARCHAR' THEN json_extract_string(j, '$.zone') END AS zone,
    CASE WHEN json_type(j, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.weight') AS DOUBLE) END AS weight,
    CASE WHEN json_type(j, '$.port_name') = 'VARCHAR' THEN json_extract_string(j, '$.port_name') END AS port_name,
    CASE WHEN json_type(j, '$.planned_duration_hours') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.planned_duration_hours') AS INTEGER) END AS planned_duration_hours,
    CASE WHEN json_type(j, '$.actual_duration_hours') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.actual_duration_hours') AS INTEGER) END AS actual_duration_hours,
    CASE WHEN json_type(j, '$.delay_hours') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.delay_hours') AS INTEGER) END AS delay_hours,
    CASE WHEN json_type(j, '$.system_pressure') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.system_pressure') AS DOUBLE) END AS system_pressure,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
    CASE WHEN json_type(j, '$.failure_reason') = 'VARCHAR' THEN json_extract_string(j, '$.failure_reason') END AS failure_reason,
    CASE WHEN json_type(j, '$.is_delayed') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.is_delayed') AS BOOLEAN) END AS is_delayed
FROM (
    SELECT *,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
    FROM (SELECT *, TRY(decode(value)) AS txt FROM container_messages)
)
