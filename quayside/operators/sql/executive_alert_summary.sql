SELECT CAST(event_time AS DATE) AS event_date,
       CASE WHEN delay_hours > 36 OR system_pressure > 85 OR risk_score > 100 THEN 'CRITICAL'
            WHEN delay_hours > 24 THEN 'HIGH' WHEN delay_hours > 8 THEN 'MEDIUM' ELSE 'LOW' END AS executive_alert_level,
       count(*) AS events, count(DISTINCT container_id) AS containers,
       count(*) FILTER (WHERE risk_score > 100) AS p1_events
FROM enriched WHERE event_time IS NOT NULL GROUP BY 1, 2
