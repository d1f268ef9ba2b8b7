SELECT msg_partition, msg_offset, container_id, event_type, event_time, prev AS previous_event_time,
       prev + to_hours(actual_duration_hours) AS expected_time,
       (epoch_us(event_time) - epoch_us(prev + to_hours(actual_duration_hours))) / 3600000000e0 AS slack_hours
FROM (SELECT *, lag(event_time) OVER (PARTITION BY container_id ORDER BY event_time, msg_timestamp, msg_partition, msg_offset) AS prev
      FROM parsed WHERE container_id IS NOT NULL AND event_time IS NOT NULL)
