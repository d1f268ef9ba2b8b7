SELECT sequence_id, container_id, zone, delay_hours, system_pressure,
       CAST(round(CAST(CAST(system_pressure * 1.5e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS zone_pressure_score,
       delay_hours * 2 AS delay_congestion_score,
       CASE WHEN is_bottleneck THEN 100 ELSE 0 END AS zone_bottleneck_rate,
       CASE WHEN system_pressure < 30 THEN 'LOW' WHEN system_pressure < 60 THEN 'STABLE'
            WHEN system_pressure < 85 THEN 'RISING' ELSE 'SEVERE' END AS congestion_trend,
       CAST(round(CAST(CAST(delay_hours * 2e0 + system_pressure * 1.5e0 + CASE WHEN is_bottleneck THEN 50e0 ELSE 0e0 END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS operational_heat_score,
       'CONGESTION_INTELLIGENCE' AS kpi_category
FROM enriched
