WITH rows AS (SELECT *, date_trunc('hour', event_time) AS hour FROM enriched WHERE event_time IS NOT NULL AND system_pressure IS NOT NULL),
hours AS (SELECT hour, avg(system_pressure) >= 70 AS high FROM rows GROUP BY 1),
numbered AS (SELECT *, row_number() OVER (ORDER BY hour) - row_number() OVER (PARTITION BY high ORDER BY hour) AS island FROM hours)
SELECT min(hour) AS episode_start, max(hour) + INTERVAL 1 HOUR AS episode_end, count(DISTINCT hour) AS high_hours,
       max(system_pressure) AS peak_pressure, count(*) AS events, count(DISTINCT container_id) AS containers,
       count(*) FILTER (WHERE is_bottleneck) AS bottleneck_events, max(hour) = (SELECT max(hour) FROM hours) AS ongoing
FROM rows JOIN numbered USING (hour) WHERE high GROUP BY island
