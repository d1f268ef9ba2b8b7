SELECT r.event_date, r.report_date, count(*) FILTER (WHERE p.msg_timestamp::DATE = r.report_date) AS new_events, count(*) AS events,
       count(DISTINCT container_id) AS containers,
       count(DISTINCT container_id) FILTER (WHERE event_type = 'DELIVERED') AS delivered_containers,
       count(*) FILTER (WHERE status = 'DELAYED') AS delayed_events, count(*) FILTER (WHERE status = 'FAILED') AS failed_events,
       avg(delay_hours) AS avg_delay_hours, count(*) * 100 / any_value(r.in_all) AS complete_pct
FROM (SELECT event_time::DATE AS event_date, msg_timestamp::DATE AS report_date, sum(count(*)) OVER (PARTITION BY event_time::DATE) AS in_all
      FROM parsed WHERE event_time IS NOT NULL GROUP BY event_time::DATE, msg_timestamp::DATE) AS r
JOIN parsed AS p ON p.event_time::DATE = r.event_date AND p.msg_timestamp::DATE <= r.report_date
GROUP BY r.event_date, r.report_date
