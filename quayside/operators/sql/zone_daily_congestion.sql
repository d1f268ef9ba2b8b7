SELECT CAST(event_time AS DATE) AS event_date, zone, count(*) AS events,
       count(*) FILTER (WHERE is_bottleneck) AS bottleneck_events,
       avg(CAST(round(CAST(CAST(delay_hours * 2e0 + system_pressure * 1.5e0 + CASE WHEN is_bottleneck THEN 50e0 ELSE 0e0 END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)) AS avg_operational_heat_score,
       max(system_pressure) AS max_system_pressure
FROM enriched WHERE event_time IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2
