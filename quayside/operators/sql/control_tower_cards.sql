-- The six headline cards over the newest 300 messages (live) and the 300 before them.
WITH live AS (SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 300),
prev AS (SELECT * FROM (SELECT * FROM parsed ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC LIMIT 600)
         ORDER BY msg_timestamp, msg_partition, msg_offset LIMIT 300),
l AS (SELECT count(DISTINCT container_id) AS c,
             count(DISTINCT container_id) FILTER (WHERE event_type = 'DELIVERED') AS d,
             count(DISTINCT container_id) FILTER (WHERE status IN ('DELAYED', 'HOLD')) AS h,
             count(DISTINCT container_id) FILTER (WHERE status = 'FAILED') AS f,
             avg(system_pressure) AS p FROM live),
q AS (SELECT count(DISTINCT container_id) FILTER (WHERE status = 'FAILED') AS f, avg(system_pressure) AS p FROM prev),
v AS (SELECT l.*, q.f AS fp, q.p AS pp,
             CASE WHEN l.c > 0 THEN (l.f * 20000 + l.c) // (2 * l.c) ELSE 0 END AS rate_h,
             round(CAST(CAST(l.p AS VARCHAR) AS DECIMAL(38, 18)), 1) AS p1,
             round(CAST(CAST(l.p - q.p AS VARCHAR) AS DECIMAL(38, 18)), 1) AS d1
      FROM l, q)
SELECT * FROM (
    SELECT 1 AS position, 'Containers (Live)' AS title, format('{:,}', c) AS value FROM v
    UNION ALL SELECT 2, 'Delivered', format('{:,}', d) FROM v
    UNION ALL SELECT 3, 'Delayed/Hold', format('{:,}', h) FROM v
    UNION ALL SELECT 4, 'Failures Δ', f::VARCHAR || ' (' || CASE WHEN f - fp >= 0 THEN '+' ELSE '-' END || abs(f - fp)::VARCHAR || ')' FROM v
    UNION ALL SELECT 5, 'Failure Rate', (rate_h // 100)::VARCHAR || '.' || lpad((rate_h % 100)::VARCHAR, 2, '0') || '%' FROM v
    UNION ALL SELECT 6, 'Pressure Δ', CASE WHEN p IS NULL THEN 'nan (+nan)' WHEN pp IS NULL THEN p1::VARCHAR || ' (+nan)' ELSE
        p1::VARCHAR || ' (' || CASE WHEN d1 >= 0 THEN '+' ELSE '-' END || abs(d1)::VARCHAR || ')' END FROM v
)
