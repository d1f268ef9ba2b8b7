-- Every stay is spelled out hour by hour, then containers are counted.
WITH here AS (SELECT * FROM parsed WHERE container_id IS NOT NULL AND event_time IS NOT NULL AND zone IS NOT NULL),
latest AS (SELECT container_id, zone FROM here QUALIFY row_number() OVER (PARTITION BY container_id
    ORDER BY event_time DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1),
staying AS (SELECT *, (SELECT max(event_time) FROM here) AS until FROM latest
            WHERE container_id NOT IN (SELECT container_id FROM parsed WHERE event_type IN ('GATE_OUT', 'DELIVERED') AND container_id IS NOT NULL)),
stays AS (
    SELECT h.container_id, h.zone, min(event_time) AS arrived, coalesce(max(until), max(event_time)) AS left_at
    FROM here h LEFT JOIN staying s ON h.container_id = s.container_id AND h.zone = s.zone GROUP BY 1, 2)
SELECT zone, hour_start, count(DISTINCT container_id) AS containers
FROM (SELECT container_id, zone, unnest(generate_series(date_trunc('hour', arrived), date_trunc('hour', left_at), INTERVAL 1 HOUR)) AS hour_start
      FROM stays)
GROUP BY 1, 2
