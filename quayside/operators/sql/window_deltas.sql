WITH live AS (SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 300),
prev AS (SELECT * FROM (SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 600)
         ORDER BY msg_timestamp, msg_partition, msg_offset LIMIT 300),
l AS (SELECT count(DISTINCT container_id) FILTER (WHERE status = 'FAILED') AS f, avg(system_pressure) AS p FROM live),
q AS (SELECT count(DISTINCT container_id) FILTER (WHERE status = 'FAILED') AS f, avg(system_pressure) AS p FROM prev)
SELECT l.f AS failed_live, q.f AS failed_previous, l.f - q.f AS failed_delta, (l.f - q.f) > 0 AS failed_worsening,
       l.p AS pressure_live, q.p AS pressure_previous, l.p - q.p AS pressure_delta, (l.p - q.p) > 0 AS pressure_worsening
FROM l, q
