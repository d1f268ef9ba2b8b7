SELECT zone, event_type, count(*) AS events, count(*) FILTER (WHERE flag) AS bottleneck_events,
       count(*) FILTER (WHERE flag) * 100e0 / count(*) AS bottleneck_rate_pct,
       avg(CAST(round(CAST(CAST(delay_hours * 2.5e0 + system_pressure * 1.5e0 + CASE WHEN flag THEN 30e0 ELSE 0e0 END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)) AS avg_bottleneck_score
FROM (SELECT *, (delay_hours > 24 OR operation_state = 'UNDER_REVIEW') AS flag FROM enriched
      WHERE zone IS NOT NULL AND event_type IS NOT NULL)
GROUP BY 1, 2
