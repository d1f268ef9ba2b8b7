WITH levels AS (
    SELECT msg_partition, container_id, msg_offset, msg_timestamp,
           coalesce(delay_hours > 36, false) OR coalesce(system_pressure > 85, false) OR coalesce(risk_score > 100, false) AS critical,
           CAST(round(CAST(CAST(delay_hours * 2e0 + system_pressure * 0.5e0 + risk_score * 0.3e0 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS risk
    FROM enriched WHERE container_id IS NOT NULL),
spells AS (
    SELECT *, count(*) FILTER (WHERE NOT critical) OVER (PARTITION BY msg_partition, container_id ORDER BY msg_offset) AS spell
    FROM levels),
closing AS (SELECT msg_partition, container_id, spell - 1 AS spell, msg_timestamp AS closed_at FROM spells WHERE NOT critical)
SELECT s.msg_partition, s.container_id, min(msg_offset) AS opened_offset, arg_min(msg_timestamp, msg_offset) AS opened_at,
       any_value(closed_at) AS closed_at, count(*) AS critical_events,
       max(risk) AS peak_risk_index
FROM spells s LEFT JOIN closing c ON c.msg_partition = s.msg_partition AND c.container_id = s.container_id AND c.spell = s.spell
WHERE critical GROUP BY s.msg_partition, s.container_id, s.spell
