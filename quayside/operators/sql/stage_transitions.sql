WITH moves AS (
    SELECT p.* FROM parsed p JOIN container_messages m ON p.msg_partition = m.partition AND p.msg_offset = m."offset"
    WHERE p.container_id IS NOT NULL AND p.event_time IS NOT NULL AND p.event_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.value ORDER BY p.msg_timestamp, p.msg_partition, p.msg_offset) = 1),
steps AS (
    SELECT container_id, lag(event_type) OVER w AS from_stage, event_type AS to_stage,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3600000000e0 AS hours
    FROM moves WINDOW w AS (PARTITION BY container_id ORDER BY event_time, msg_timestamp, msg_partition, msg_offset)
    UNION ALL
    SELECT container_id, event_type, NULL, NULL FROM moves QUALIFY row_number() OVER (
        PARTITION BY container_id ORDER BY event_time DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT container_id) AS containers, avg(hours) AS avg_hours, max(hours) AS max_hours,
       CASE WHEN from_stage IS NULL THEN coalesce(any_value(t.step) = 0, false)
            WHEN to_stage IS NULL THEN coalesce(any_value(f.is_terminal), false)
            ELSE coalesce(any_value(t.step) = any_value(f.step) + 1, false) END AS planned
FROM steps LEFT JOIN stage_model f ON f.stage = from_stage LEFT JOIN stage_model t ON t.stage = to_stage
GROUP BY from_stage, to_stage
