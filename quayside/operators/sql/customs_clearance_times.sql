SELECT container_id, s AS submitted_time, c AS cleared_time, (epoch_us(c) - epoch_us(s)) / 3600000000e0 AS clearance_hours,
       inspected, customs_delay_hours
FROM (SELECT container_id, min(event_time) FILTER (WHERE event_type = 'CUSTOMS_SUBMITTED') AS s,
             min(event_time) FILTER (WHERE event_type = 'CUSTOMS_CLEAR') AS c,
             coalesce(bool_or(event_type = 'CUSTOMS_INSPECTED'), false) AS inspected,
             coalesce(sum(delay_hours) FILTER (WHERE starts_with(event_type, 'CUSTOMS')), 0)::BIGINT AS customs_delay_hours
      FROM parsed WHERE container_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
WHERE s IS NOT NULL AND c IS NOT NULL
