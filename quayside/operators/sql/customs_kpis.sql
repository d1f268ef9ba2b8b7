SELECT sequence_id, container_id, zone, event_type, delay_hours,
       coalesce(delay_hours > 0, false) AS customs_delay_flag,
       CAST(round(CAST(CAST(system_pressure * 1.25e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS inspection_pressure,
       review AS manual_review_flag,
       CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS customs_risk_tier,
       CAST(round(CAST(CAST(stage_efficiency_ratio * 100e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS clearance_efficiency_score,
       coalesce(delay_hours > 24 OR review OR customs_risk = 'HIGH', false) AS high_risk_cargo,
       'CUSTOMS_INTELLIGENCE' AS kpi_category
FROM (SELECT *, coalesce(status = 'HOLD' OR failure_reason = 'WAITING_MANUAL_REVIEW', false) AS review
      FROM enriched WHERE starts_with(event_type, 'CUSTOMS'))
