WITH staged AS (
    SELECT p.*, m.step,
           row_number() OVER (PARTITION BY container_id
               ORDER BY event_time DESC NULLS LAST, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM parsed p JOIN stage_model m ON p.event_type = m.stage WHERE container_id IS NOT NULL)
SELECT container_id, CAST(max(step) + 1 AS INTEGER) AS step, bool_or(event_type = 'DELIVERED') AS completed,
       max(container_type) FILTER (WHERE rn = 1) AS container_type,
       max(shipping_line) FILTER (WHERE rn = 1) AS shipping_line,
       max(zone) FILTER (WHERE rn = 1) AS zone, max(weight) FILTER (WHERE rn = 1) AS weight,
       max(event_time) AS last_event_time
FROM staged GROUP BY 1
