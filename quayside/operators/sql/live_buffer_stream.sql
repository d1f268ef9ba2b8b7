SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 3000
