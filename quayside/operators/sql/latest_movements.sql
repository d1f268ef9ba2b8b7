SELECT CAST(row_number() OVER (ORDER BY event_time DESC, sequence_id DESC NULLS LAST, msg_timestamp DESC,
                                        msg_partition DESC, msg_offset DESC) AS INTEGER) AS rank,
       msg_partition, msg_offset, sequence_id, container_id, event_type, event_time, shipping_line, zone, status,
       delay_hours, system_pressure
FROM parsed WHERE event_time IS NOT NULL
QUALIFY rank <= 25
