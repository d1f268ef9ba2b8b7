WITH moves AS (
    SELECT p.*, row_number() OVER (PARTITION BY m.value ORDER BY p.msg_timestamp, p.msg_partition, p.msg_offset) AS copy
    FROM parsed p JOIN container_messages m ON p.msg_partition = m.partition AND p.msg_offset = m."offset"
    WHERE p.container_id IS NOT NULL AND p.event_time IS NOT NULL AND p.event_type IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY event_time, msg_timestamp, msg_partition, msg_offset) AS place
           FROM moves WHERE copy = 1),
journeys AS (
    SELECT string_agg(event_type, ' > ' ORDER BY place) AS journey, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3600000000e0 AS hours
    FROM placed JOIN (SELECT container_id, min(place) AS delivered FROM placed WHERE event_type = 'DELIVERED' GROUP BY 1) USING (container_id)
    WHERE place <= delivered GROUP BY container_id)
SELECT journey, count(*) AS containers, count(*) * 100.0::DOUBLE / (SELECT count(*) FROM journeys) AS share_pct, avg(hours) AS avg_hours,
       journey = (SELECT string_agg(stage, ' > ' ORDER BY step) FROM stage_model) AS planned
FROM journeys GROUP BY journey
