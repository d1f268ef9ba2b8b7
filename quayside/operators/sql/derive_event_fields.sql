SELECT movement_id, stage, status, planned_duration_hours, actual_duration_hours,
       CASE WHEN contains(stage, 'CUSTOMS') THEN 'CUSTOMS' WHEN stage IS NOT NULL THEN 'OPERATIONS' END AS event_category,
       CAST(CASE WHEN actual_duration_hours IS NOT NULL AND planned_duration_hours IS NOT NULL
                 THEN greatest(actual_duration_hours::BIGINT - planned_duration_hours, 0) END AS INTEGER) AS delay_hours,
       status = 'DELAYED' AS is_delayed
FROM container_movements
