SELECT CAST(event_time AS DATE) AS event_date, count(*) AS customs_events, count(DISTINCT container_id) AS containers,
       count(*) FILTER (WHERE coalesce(status = 'HOLD' OR failure_reason = 'WAITING_MANUAL_REVIEW', false)) AS manual_reviews,
       count(*) FILTER (WHERE coalesce(delay_hours > 0, false)) AS delayed_events,
       count(*) FILTER (WHERE coalesce(delay_hours > 24 OR status = 'HOLD' OR failure_reason = 'WAITING_MANUAL_REVIEW' OR customs_risk = 'HIGH', false)) AS high_risk_events,
       avg(CAST(round(CAST(CAST(system_pressure * 1.25e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)) AS avg_inspection_pressure
FROM enriched WHERE starts_with(event_type, 'CUSTOMS') AND event_time IS NOT NULL GROUP BY 1
