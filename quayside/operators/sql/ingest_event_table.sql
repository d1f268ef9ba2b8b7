-- One row per distinct readable value, at its earliest copy by (broker time, partition, offset).
WITH readable AS (
    SELECT p.*, m.value,
           row_number() OVER (PARTITION BY m.value ORDER BY p.msg_timestamp, p.msg_partition, p.msg_offset) AS rn,
           count(*) OVER (PARTITION BY m.value) AS copies
    FROM parsed p JOIN container_messages m ON p.msg_partition = m.partition AND p.msg_offset = m."offset"
    WHERE COALESCE(sequence_id::VARCHAR, container_id, event_type, event_category, event_time::VARCHAR, container_type,
                   shipping_line, zone, weight::VARCHAR, port_name, planned_duration_hours::VARCHAR,
                   actual_duration_hours::VARCHAR, delay_hours::VARCHAR, system_pressure::VARCHAR, status,
                   failure_reason, is_delayed::VARCHAR) IS NOT NULL)
SELECT msg_partition, msg_offset, msg_timestamp, copies, CAST(event_time AS DATE) AS event_date,
       sequence_id, container_id, event_type, event_category, event_time, container_type, shipping_line, zone,
       weight, port_name, planned_duration_hours, actual_duration_hours, delay_hours, system_pressure, status,
       failure_reason, is_delayed
FROM readable WHERE rn = 1
