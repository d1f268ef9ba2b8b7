SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       avg(system_pressure) AS avg_system_pressure, max(system_pressure) AS max_system_pressure,
       count(*) FILTER (WHERE system_pressure >= 70) AS high_pressure_events,
       count(*) FILTER (WHERE status = 'DELAYED') AS delayed_events
FROM parsed WHERE event_time IS NOT NULL GROUP BY 1
