SELECT msg_partition, msg_offset, container_id, event_type, event_time, msg_timestamp,
       (epoch_us(msg_timestamp) - epoch_us(event_time)) / 1000000e0 AS lateness_seconds
FROM parsed WHERE event_time IS NOT NULL AND epoch_us(msg_timestamp) - epoch_us(event_time) > 60000000
