SELECT key, value, topic, partition, "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", timestampType,
       CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS ingest_date
FROM container_messages
