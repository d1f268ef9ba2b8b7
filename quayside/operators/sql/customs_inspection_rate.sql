SELECT week_start, shipping_line,
       count(*) FILTER (WHERE s) AS containers_submitted,
       count(*) FILTER (WHERE s AND i) AS containers_inspected,
       count(*) FILTER (WHERE s AND i) * 100e0 / count(*) FILTER (WHERE s) AS inspection_rate_pct
FROM (SELECT CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, shipping_line, container_id,
             bool_or(event_type = 'CUSTOMS_SUBMITTED') AS s, bool_or(event_type = 'CUSTOMS_INSPECTED') AS i
      FROM parsed
      WHERE container_id IS NOT NULL AND shipping_line IS NOT NULL AND event_time IS NOT NULL
        AND event_type IN ('CUSTOMS_SUBMITTED', 'CUSTOMS_INSPECTED')
      GROUP BY 1, 2, 3)
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE s) > 0
