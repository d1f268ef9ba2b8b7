WITH c AS (
    SELECT container_id,
           min(event_time) FILTER (WHERE event_type = 'VESSEL_ARRIVED') AS arrived,
           arg_min_null(shipping_line, event_time) FILTER (WHERE event_type = 'VESSEL_ARRIVED') AS line,
           min(event_time) FILTER (WHERE event_type = 'DELIVERED') AS delivered
    FROM parsed
    WHERE container_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('VESSEL_ARRIVED', 'DELIVERED')
    GROUP BY 1),
h AS (SELECT line, (epoch_us(delivered) - epoch_us(arrived)) / 3600000000e0 AS hours
      FROM c WHERE arrived IS NOT NULL AND line IS NOT NULL)
SELECT line AS shipping_line, count(*) AS containers_arrived, count(hours) AS containers_delivered,
       count(*) FILTER (WHERE hours <= 72) AS delivered_within_sla,
       count(*) FILTER (WHERE hours <= 72) * 100e0 / count(*) AS sla_rate_pct,
       avg(hours) AS avg_turnaround_hours
FROM h GROUP BY 1
