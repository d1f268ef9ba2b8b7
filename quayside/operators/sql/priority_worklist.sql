SELECT CAST(row_number() OVER (ORDER BY idx DESC, msg_timestamp, msg_partition, msg_offset) AS INTEGER) AS rank,
       msg_partition, msg_offset, sequence_id, container_id, zone, event_type, idx AS executive_risk_index,
       CASE WHEN delay_hours > 36 OR system_pressure > 85 OR risk_score > 100 THEN 'CRITICAL'
            WHEN delay_hours > 24 THEN 'HIGH' WHEN delay_hours > 8 THEN 'MEDIUM' ELSE 'LOW' END AS executive_alert_level,
       CASE WHEN risk_score > 100 THEN 'P1' WHEN customs_risk = 'HIGH' THEN 'P2'
            WHEN system_pressure > 70 THEN 'P3' ELSE 'P4' END AS priority_queue
FROM (SELECT *, CAST(round(CAST(CAST(delay_hours * 2e0 + system_pressure * 0.5e0 + risk_score * 0.3e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS idx
      FROM enriched)
WHERE idx IS NOT NULL
QUALIFY rank <= 100
