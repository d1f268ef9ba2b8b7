SELECT sequence_id, container_id, zone, idx AS executive_risk_index,
       greatest(0e0, least(CAST(round(CAST(CAST(100e0 - delay_hours * 1.5e0 - system_pressure * 0.3e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE), 100e0)) AS port_health_score,
       CAST(round(CAST(CAST(stage_efficiency_ratio * 100e0 - delay_hours AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS stability_index,
       CASE WHEN delay_hours > 36 OR system_pressure > 85 OR risk_score > 100 THEN 'CRITICAL'
            WHEN delay_hours > 24 THEN 'HIGH' WHEN delay_hours > 8 THEN 'MEDIUM' ELSE 'LOW' END AS executive_alert_level,
       CASE WHEN risk_score > 100 THEN 'P1' WHEN customs_risk = 'HIGH' THEN 'P2'
            WHEN system_pressure > 70 THEN 'P3' ELSE 'P4' END AS priority_queue,
       CASE WHEN idx >= 120 THEN 'CRITICAL_OPERATION' WHEN idx >= 80 THEN 'AT_RISK'
            WHEN idx >= 40 THEN 'WATCHLIST' ELSE 'HEALTHY_OPERATION' END AS executive_summary,
       'EXECUTIVE_PLATFORM' AS kpi_category
FROM (SELECT *, CAST(round(CAST(CAST(delay_hours * 2e0 + system_pressure * 0.5e0 + risk_score * 0.3e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS idx
      FROM enriched)
