SELECT count(DISTINCT container_id) AS containers,
       count(DISTINCT container_id) FILTER (WHERE event_type = 'DELIVERED') AS delivered,
       count(DISTINCT container_id) FILTER (WHERE status IN ('DELAYED', 'HOLD')) AS delayed,
       count(DISTINCT container_id) FILTER (WHERE status = 'FAILED') AS failed,
       coalesce(count(DISTINCT container_id) FILTER (WHERE status = 'FAILED') * 100e0 / nullif(count(DISTINCT container_id), 0), 0e0) AS failure_rate_pct,
       avg(system_pressure) AS avg_pressure
FROM (SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 300)
