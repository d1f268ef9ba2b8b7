WITH here AS (SELECT * FROM parsed WHERE container_id IS NOT NULL AND event_time IS NOT NULL),
times AS (
    SELECT container_id, event_time AS silent_since, arg_max(coalesce(event_type, ''), (msg_timestamp, msg_partition, msg_offset)) AS last_stage,
           lead(event_time) OVER (PARTITION BY container_id ORDER BY event_time) AS moved_at
    FROM here GROUP BY container_id, event_time),
delivered AS (SELECT container_id, min(event_time) AS delivered_at FROM here WHERE event_type = 'DELIVERED' GROUP BY 1)
SELECT container_id, silent_since, nullif(last_stage, '') AS last_stage, moved_at
FROM times LEFT JOIN delivered USING (container_id)
WHERE coalesce(moved_at, (SELECT max(event_time) FROM here)) - silent_since >= INTERVAL 48 HOUR
  AND (delivered_at IS NULL OR silent_since < delivered_at)
