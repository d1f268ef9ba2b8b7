SELECT CAST(row_number() OVER (ORDER BY total_delay_hours DESC, container_id) AS INTEGER) AS rank,
       container_id, total_delay_hours, events, distinct_stages, delivered
FROM (SELECT container_id, count(*) AS events, CAST(count(DISTINCT m.stage) AS INTEGER) AS distinct_stages,
             bool_or(event_type = 'DELIVERED') AS delivered, coalesce(sum(delay_hours), 0)::BIGINT AS total_delay_hours
      FROM parsed p LEFT JOIN stage_model m ON p.event_type = m.stage
      WHERE container_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
