-- Parsed events with the eight per-event features; r() is rounding half away
-- from zero at 2 decimals of the double's shortest decimal form.
SELECT *,
    CASE status WHEN 'SUCCESS' THEN 'NORMAL_FLOW' WHEN 'DELAYED' THEN 'PORT_DELAY'
                WHEN 'FAILED' THEN 'OPERATION_FAILED' WHEN 'HOLD' THEN 'UNDER_REVIEW' ELSE 'UNKNOWN' END AS operation_state,
    CASE WHEN delay_hours = 0 THEN 'ON_TIME' WHEN delay_hours <= 6 THEN 'LOW_DELAY'
         WHEN delay_hours <= 24 THEN 'MEDIUM_DELAY' ELSE 'CRITICAL_DELAY' END AS delay_severity,
    CASE WHEN system_pressure < 30 THEN 'LOW' WHEN system_pressure < 70 THEN 'MEDIUM' ELSE 'HIGH' END AS pressure_level,
    CAST(round(CAST(CAST(CASE WHEN actual_duration_hours <> 0 THEN planned_duration_hours::DOUBLE / actual_duration_hours END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS stage_efficiency_ratio,
    (delay_hours > 24 OR status = 'HOLD') AS is_bottleneck,
    CAST(round(CAST(CAST(delay_hours * 2e0 + system_pressure * 0.5e0 + CASE WHEN status = 'FAILED' THEN 50e0 ELSE 0e0 END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS risk_score,
    CASE WHEN failure_reason IN ('WAITING_MANUAL_REVIEW', 'DOCUMENT_VERIFICATION', 'INSPECTION_BACKLOG', 'CUSTOMS_REJECTED') THEN 'HIGH' ELSE 'NORMAL' END AS customs_risk,
    CASE event_type WHEN 'VESSEL_ARRIVED' THEN 10 WHEN 'CONTAINER_DISCHARGED' THEN 25 WHEN 'YARD_ENTER' THEN 40
         WHEN 'CUSTOMS_SUBMITTED' THEN 55 WHEN 'CUSTOMS_INSPECTED' THEN 70 WHEN 'CUSTOMS_CLEAR' THEN 85
         WHEN 'GATE_OUT' THEN 95 WHEN 'DELIVERED' THEN 100 ELSE 0 END AS progress_pct
FROM parsed
