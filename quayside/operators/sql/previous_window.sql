SELECT * FROM (SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 600)
ORDER BY msg_timestamp, msg_partition, msg_offset LIMIT 300
