WITH j AS (
    SELECT p.*, m.stage AS k_stage, m.min_planned_hours, m.max_planned_hours,
           r.status AS k_status, r.min_extra_hours, r.max_extra_hours, r.reasons,
           COALESCE(sequence_id::VARCHAR, container_id, event_type, event_category, event_time::VARCHAR, container_type,
                    shipping_line, zone, weight::VARCHAR, port_name, planned_duration_hours::VARCHAR,
                    actual_duration_hours::VARCHAR, delay_hours::VARCHAR, system_pressure::VARCHAR, p.status,
                    failure_reason, is_delayed::VARCHAR) IS NULL AS unreadable
    FROM parsed p LEFT JOIN stage_model m ON p.event_type = m.stage LEFT JOIN status_rules r ON p.status = r.status),
v AS (
    SELECT msg_partition, msg_offset, unnest(CASE WHEN unreadable THEN [{'rule': 'unreadable', 'field': NULL::VARCHAR}] ELSE [
        CASE WHEN sequence_id IS NULL THEN {'rule': 'missing', 'field': 'sequence_id'} END,
        CASE WHEN container_id IS NULL THEN {'rule': 'missing', 'field': 'container_id'} END,
        CASE WHEN event_type IS NULL THEN {'rule': 'missing', 'field': 'event_type'} END,
        CASE WHEN event_category IS NULL THEN {'rule': 'missing', 'field': 'event_category'} END,
        CASE WHEN event_time IS NULL THEN {'rule': 'missing', 'field': 'event_time'} END,
        CASE WHEN container_type IS NULL THEN {'rule': 'missing', 'field': 'container_type'} END,
        CASE WHEN shipping_line IS NULL THEN {'rule': 'missing', 'field': 'shipping_line'} END,
        CASE WHEN zone IS NULL THEN {'rule': 'missing', 'field': 'zone'} END,
        CASE WHEN weight IS NULL THEN {'rule': 'missing', 'field': 'weight'} END,
        CASE WHEN port_name IS NULL THEN {'rule': 'missing', 'field': 'port_name'} END,
        CASE WHEN planned_duration_hours IS NULL THEN {'rule': 'missing', 'field': 'planned_duration_hours'} END,
        CASE WHEN actual_duration_hours IS NULL THEN {'rule': 'missing', 'field': 'actual_duration_hours'} END,
        CASE WHEN delay_hours IS NULL THEN {'rule': 'missing', 'field': 'delay_hours'} END,
        CASE WHEN system_pressure IS NULL THEN {'rule': 'missing', 'field': 'system_pressure'} END,
        CASE WHEN status IS NULL THEN {'rule': 'missing', 'field': 'status'} END,
        CASE WHEN failure_reason IS NULL THEN {'rule': 'missing', 'field': 'failure_reason'} END,
        CASE WHEN is_delayed IS NULL THEN {'rule': 'missing', 'field': 'is_delayed'} END,
        CASE WHEN event_type IS NOT NULL AND k_stage IS NULL THEN {'rule': 'out_of_domain', 'field': 'event_type'} END,
        CASE WHEN event_category NOT IN ('CUSTOMS', 'OPERATIONS') THEN {'rule': 'out_of_domain', 'field': 'event_category'} END,
        CASE WHEN container_type NOT IN ('20FT', '40FT') THEN {'rule': 'out_of_domain', 'field': 'container_type'} END,
        CASE WHEN zone NOT IN ('BERTH_A', 'BERTH_B', 'YARD_1', 'YARD_2', 'CUSTOMS_AREA') THEN {'rule': 'out_of_domain', 'field': 'zone'} END,
        CASE WHEN status IS NOT NULL AND k_status IS NULL THEN {'rule': 'out_of_domain', 'field': 'status'} END,
        CASE WHEN NOT weight BETWEEN 5000 AND 30000 THEN {'rule': 'out_of_domain', 'field': 'weight'} END,
        CASE WHEN NOT (system_pressure BETWEEN 2.5 AND 100 AND system_pressure / 2.5e0 = floor(system_pressure / 2.5e0))
             THEN {'rule': 'out_of_domain', 'field': 'system_pressure'} END,
        CASE WHEN k_stage IS NOT NULL AND NOT planned_duration_hours BETWEEN min_planned_hours AND max_planned_hours
             THEN {'rule': 'out_of_domain', 'field': 'planned_duration_hours'} END,
        CASE WHEN k_status IS NOT NULL AND NOT (actual_duration_hours::BIGINT - planned_duration_hours) BETWEEN min_extra_hours AND max_extra_hours
             THEN {'rule': 'out_of_domain', 'field': 'actual_duration_hours'} END,
        CASE WHEN k_status IS NOT NULL AND NOT list_contains(reasons, failure_reason)
             THEN {'rule': 'out_of_domain', 'field': 'failure_reason'} END,
        CASE WHEN event_type IS NOT NULL
              AND event_category <> CASE WHEN contains(event_type, 'CUSTOMS') THEN 'CUSTOMS' ELSE 'OPERATIONS' END
             THEN {'rule': 'inconsistent', 'field': 'event_category'} END,
        CASE WHEN planned_duration_hours IS NOT NULL AND actual_duration_hours IS NOT NULL
              AND delay_hours <> greatest(actual_duration_hours::BIGINT - planned_duration_hours, 0)
             THEN {'rule': 'inconsistent', 'field': 'delay_hours'} END,
        CASE WHEN is_delayed <> (status = 'DELAYED') THEN {'rule': 'inconsistent', 'field': 'is_delayed'} END
    ] END) AS x
    FROM j)
SELECT msg_partition, msg_offset, x.rule AS rule, x.field AS field FROM v WHERE x IS NOT NULL
