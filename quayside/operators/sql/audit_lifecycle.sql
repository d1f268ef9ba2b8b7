WITH seq AS (
    SELECT p.*, m.step,
           lag(m.step) OVER w AS prev_step,
           lag(container_type) OVER w AS prev_type, lag(shipping_line) OVER w AS prev_line,
           lag(zone) OVER w AS prev_zone, lag(weight) OVER w AS prev_weight,
           row_number() OVER w AS rn,
           count(*) FILTER (WHERE event_type = 'DELIVERED') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS dlv_before
    FROM parsed p JOIN stage_model m ON p.event_type = m.stage
    WHERE container_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY container_id ORDER BY event_time, msg_timestamp, msg_partition, msg_offset)),
rules AS (
    SELECT *, unnest([
        CASE WHEN rn = 1 AND step <> 0 THEN 'wrong_first_stage' END,
        CASE WHEN rn > 1 AND step > prev_step + 1 THEN 'skipped_stage' END,
        CASE WHEN rn > 1 AND step = prev_step THEN 'repeated_stage' END,
        CASE WHEN rn > 1 AND step < prev_step THEN 'stage_reversed' END,
        CASE WHEN rn > 1 AND dlv_before > 0 THEN 'after_delivery' END,
        CASE WHEN rn > 1 AND ((container_type <> prev_type) OR (shipping_line <> prev_line)
                              OR (zone <> prev_zone) OR (weight <> prev_weight)) THEN 'attribute_changed' END
    ]) AS rule FROM seq)
SELECT container_id, msg_partition, msg_offset, event_type, event_time, rule FROM rules WHERE rule IS NOT NULL
