SELECT shipping_line, count(*) AS events, count(DISTINCT container_id) AS containers,
       count(*) FILTER (WHERE status = 'DELAYED') AS delayed_events,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_events,
       count(*) FILTER (WHERE status = 'DELAYED') * 100e0 / count(*) AS delay_rate_pct,
       avg(delay_hours) AS avg_delay_hours, avg(risk_score) AS avg_risk_score
FROM enriched WHERE shipping_line IS NOT NULL GROUP BY 1
