SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events, count(DISTINCT container_id) AS containers,
       count(DISTINCT container_id) FILTER (WHERE event_type = 'DELIVERED') AS delivered_containers,
       count(*) FILTER (WHERE status = 'DELAYED') AS delayed_events,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_events,
       count(*) FILTER (WHERE is_bottleneck) AS bottleneck_events,
       avg(delay_hours) AS avg_delay_hours, avg(system_pressure) AS avg_system_pressure
FROM enriched WHERE event_time IS NOT NULL GROUP BY 1
