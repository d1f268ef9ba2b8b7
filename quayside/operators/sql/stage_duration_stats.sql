SELECT e.event_type, count(*) AS events, avg(planned_duration_hours) AS avg_planned_hours,
       avg(actual_duration_hours) AS avg_actual_hours, avg(delay_hours) AS avg_delay_hours,
       avg(stage_efficiency_ratio) AS avg_efficiency,
       count(*) FILTER (WHERE planned_duration_hours IS NOT NULL
                        AND NOT planned_duration_hours BETWEEN m.min_planned_hours AND m.max_planned_hours) AS planned_out_of_range
FROM enriched e JOIN stage_model m ON e.event_type = m.stage GROUP BY 1
