WITH ranked AS (
    SELECT p.*, row_number() OVER (PARTITION BY container_id
        ORDER BY event_time DESC NULLS LAST, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM parsed p JOIN stage_model m ON p.event_type = m.stage WHERE container_id IS NOT NULL),
state AS (
    SELECT container_id, max(m.step) + 1 AS step, bool_or(event_type = 'DELIVERED') AS completed,
           max(event_time) AS last_event_time, max(CASE WHEN rn = 1 THEN event_type END) AS last_stage
    FROM ranked r JOIN stage_model m ON r.event_type = m.stage GROUP BY 1),
newest AS (SELECT max(event_time) AS t FROM parsed)
SELECT s.container_id, s.last_stage, s.last_event_time,
       (epoch_us(newest.t) - epoch_us(s.last_event_time)) / 3600000000e0 AS idle_hours, m.stage AS next_stage
FROM state s CROSS JOIN newest LEFT JOIN stage_model m ON m.step = s.step
WHERE NOT s.completed AND s.last_event_time IS NOT NULL AND s.last_event_time <= newest.t - INTERVAL 48 HOUR
