SELECT container_id, zone, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3600000000e0 AS dwell_hours
FROM parsed WHERE container_id IS NOT NULL AND zone IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
