SELECT value, arg_min_null(key, k) AS first_key, count(*) AS copies, arg_min_null(partition, k) AS first_partition,
       arg_min_null("offset", k) AS first_offset, min("timestamp")::TIMESTAMP AS first_timestamp,
       max("timestamp")::TIMESTAMP AS last_timestamp
FROM (SELECT *, (epoch_us("timestamp")::HUGEINT * 100000 + partition) * 100000000000 + "offset" AS k
      FROM container_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
GROUP BY value
