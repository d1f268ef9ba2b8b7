WITH firsts AS (SELECT container_id, min(event_time) AS first_event_time FROM parsed
                WHERE container_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
SELECT container_id, first_event_time,
       count(*) OVER (ORDER BY first_event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS containers_so_far,
       least(count(*) OVER (ORDER BY first_event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 2.5e0, 100e0) AS port_pressure
FROM firsts
