SELECT status, failure_reason, count(*) AS events, count(DISTINCT container_id) AS containers,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM parsed
WHERE COALESCE(sequence_id::VARCHAR, container_id, event_type, event_category, event_time::VARCHAR, container_type,
               shipping_line, zone, weight::VARCHAR, port_name, planned_duration_hours::VARCHAR,
               actual_duration_hours::VARCHAR, delay_hours::VARCHAR, system_pressure::VARCHAR, status,
               failure_reason, is_delayed::VARCHAR) IS NOT NULL
GROUP BY 1, 2
