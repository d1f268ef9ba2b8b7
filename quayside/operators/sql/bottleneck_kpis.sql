SELECT sequence_id, container_id, zone, delay_hours, system_pressure, flag AS bottleneck_flag_local,
       CAST(round(CAST(CAST(delay_hours * 2.5e0 + system_pressure * 1.5e0 + CASE WHEN flag THEN 30e0 ELSE 0e0 END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS bottleneck_score,
       CAST(round(CAST(CAST(system_pressure * delay_hours AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS zone_pressure_index,
       'BOTTLENECK_INTELLIGENCE' AS kpi_category
FROM (SELECT *, (delay_hours > 24 OR operation_state = 'UNDER_REVIEW') AS flag FROM enriched)
