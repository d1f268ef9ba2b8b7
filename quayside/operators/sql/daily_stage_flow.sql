-- Flow indicators per 1-day epoch-aligned window and stage, rounded half
-- away from zero from exact integer sums.
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, event_type, n AS containers_processed,
       CASE WHEN dn > 0 THEN sign(ds) * ((abs(ds) * 200 + dn) // (2 * dn)) / 100.0 END AS avg_delay_hours,
       CASE WHEN en > 0 THEN sign(es) * ((abs(es) * 2 + en) // (2 * en)) / 100.0 END AS avg_efficiency,
       ((sn * 20000 + n) // (2 * n)) / 100.0 AS success_rate_pct
FROM (
    SELECT time_bucket(INTERVAL 1 DAY, event_time) AS window_start, event_type, count(*) AS n,
           sum(delay_hours)::HUGEINT AS ds, count(delay_hours) AS dn,
           sum(round(stage_efficiency_ratio * 100))::HUGEINT AS es, count(stage_efficiency_ratio) AS en,
           count(*) FILTER (WHERE status = 'SUCCESS') AS sn
    FROM enriched WHERE event_time IS NOT NULL GROUP BY ALL
)
