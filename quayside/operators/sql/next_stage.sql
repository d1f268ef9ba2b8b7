SELECT s.container_id, s.step, m.stage AS next_stage
FROM (SELECT container_id, CAST(max(m.step) + 1 AS INTEGER) AS step
      FROM parsed p JOIN stage_model m ON p.event_type = m.stage
      WHERE container_id IS NOT NULL GROUP BY 1) s
LEFT JOIN stage_model m ON m.step = s.step
