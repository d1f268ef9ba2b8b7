WITH state AS (
    SELECT container_id, max(step) + 1 AS step, bool_or(event_type = 'DELIVERED') AS completed, max(event_time) AS last_event_time
    FROM parsed JOIN stage_model ON stage = event_type WHERE container_id IS NOT NULL GROUP BY 1),
hours AS (SELECT event_type, avg(actual_duration_hours) AS hours FROM parsed GROUP BY 1),
forecast AS (
    SELECT container_id, last_event_time, (SELECT stage FROM stage_model m WHERE m.step = state.step) AS next_stage,
           (SELECT count(*) FROM stage_model m WHERE m.step >= state.step)::INTEGER AS remaining_stages,
           (SELECT CASE WHEN count(*) = count(hours) THEN sum(hours) END
            FROM stage_model m LEFT JOIN hours ON event_type = stage WHERE m.step >= state.step) AS remaining_hours
    FROM state WHERE NOT completed AND last_event_time IS NOT NULL)
SELECT *, last_event_time + to_microseconds(round(remaining_hours * 3600000000)::BIGINT) AS expected_delivery_time,
       last_event_time + to_microseconds(round(remaining_hours * 3600000000)::BIGINT) < (SELECT max(event_time) FROM parsed) AS overdue
FROM forecast
