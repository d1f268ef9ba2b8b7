SELECT e.event_type, pressure_level, count(*) AS events,
       count(*) FILTER (WHERE status = 'DELAYED') / count(*)::DOUBLE AS delayed_share,
       count(*) FILTER (WHERE status = 'FAILED') / count(*)::DOUBLE AS failed_share,
       count(*) FILTER (WHERE status = 'HOLD') / count(*)::DOUBLE AS hold_share,
       avg(least(least(0.95e0, m.base_delay_probability + system_pressure / 100e0 * 0.30e0), 0.90e0)) AS model_delay_probability
FROM enriched e JOIN stage_model m ON e.event_type = m.stage
WHERE system_pressure IS NOT NULL GROUP BY 1, 2
