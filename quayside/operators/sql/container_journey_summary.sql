SELECT container_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events,
       CAST(count(DISTINCT m.stage) AS INTEGER) AS distinct_stages, bool_or(event_type = 'DELIVERED') AS delivered,
       coalesce(sum(delay_hours), 0)::BIGINT AS total_delay_hours,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3600000000e0 AS dwell_hours
FROM parsed p LEFT JOIN stage_model m ON p.event_type = m.stage
WHERE container_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
