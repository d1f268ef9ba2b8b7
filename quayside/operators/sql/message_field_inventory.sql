WITH objects AS (
    SELECT "timestamp"::TIMESTAMP AS seen, "partition" AS p, "offset" AS o, CAST(txt AS JSON) AS j
    FROM (SELECT *, TRY(decode(value)) AS txt FROM container_messages)
    WHERE CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END),
fields AS (
    SELECT seen, e.key AS field,
           CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                ELSE lower(e.type) END AS value_type
    FROM objects, json_each(objects.j) AS e)
SELECT field, value_type, count(*) AS messages, count(*) * 100 / (SELECT count(*) FROM objects) AS share_pct,
       min(seen) AS first_seen, max(seen) AS last_seen,
       field IN ('sequence_id', 'container_id', 'event_type', 'event_category', 'event_time', 'container_type', 'shipping_line', 'zone',
                 'weight', 'port_name', 'planned_duration_hours', 'actual_duration_hours', 'delay_hours', 'system_pressure', 'status',
                 'failure_reason', 'is_delayed') AS event_field
FROM fields GROUP BY field, value_type
