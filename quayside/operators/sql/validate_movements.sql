WITH once AS (
    SELECT movement_id, count(*) AS n, any_value(unit_number) AS unit_number, any_value(stage) AS stage,
           any_value(movement_time) AS movement_time, any_value(container_type) AS container_type,
           any_value(shipping_line) AS shipping_line, any_value(zone) AS zone, any_value(weight) AS weight,
           any_value(port_name) AS port_name, any_value(planned_duration_hours) AS planned_duration_hours,
           any_value(actual_duration_hours) AS actual_duration_hours, any_value(system_pressure) AS system_pressure,
           any_value(status) AS status, any_value(failure_reason) AS failure_reason, any_value(source_file) AS source_file
    FROM container_movements GROUP BY movement_id),
j AS (
    SELECT o.*, m.stage AS k_stage, m.min_planned_hours, m.max_planned_hours,
           r.status AS k_status, r.min_extra_hours, r.max_extra_hours, r.reasons
    FROM once o LEFT JOIN stage_model m ON o.stage = m.stage LEFT JOIN status_rules r ON o.status = r.status),
v AS (
    SELECT movement_id, unnest([
        CASE WHEN n > 1 THEN {'rule': 'duplicate_load', 'field': NULL::VARCHAR} END,
        CASE WHEN unit_number IS NULL THEN {'rule': 'missing', 'field': 'unit_number'} END,
        CASE WHEN stage IS NULL THEN {'rule': 'missing', 'field': 'stage'} END,
        CASE WHEN movement_time IS NULL THEN {'rule': 'missing', 'field': 'movement_time'} END,
        CASE WHEN container_type IS NULL THEN {'rule': 'missing', 'field': 'container_type'} END,
        CASE WHEN shipping_line IS NULL THEN {'rule': 'missing', 'field': 'shipping_line'} END,
        CASE WHEN zone IS NULL THEN {'rule': 'missing', 'field': 'zone'} END,
        CASE WHEN weight IS NULL THEN {'rule': 'missing', 'field': 'weight'} END,
        CASE WHEN port_name IS NULL THEN {'rule': 'missing', 'field': 'port_name'} END,
        CASE WHEN planned_duration_hours IS NULL THEN {'rule': 'missing', 'field': 'planned_duration_hours'} END,
        CASE WHEN actual_duration_hours IS NULL THEN {'rule': 'missing', 'field': 'actual_duration_hours'} END,
        CASE WHEN system_pressure IS NULL THEN {'rule': 'missing', 'field': 'system_pressure'} END,
        CASE WHEN status IS NULL THEN {'rule': 'missing', 'field': 'status'} END,
        CASE WHEN failure_reason IS NULL THEN {'rule': 'missing', 'field': 'failure_reason'} END,
        CASE WHEN source_file IS NULL THEN {'rule': 'missing', 'field': 'source_file'} END,
        CASE WHEN stage IS NOT NULL AND k_stage IS NULL THEN {'rule': 'out_of_domain', 'field': 'stage'} END,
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
             THEN {'rule': 'out_of_domain', 'field': 'failure_reason'} END
    ]) AS x FROM j)
SELECT movement_id, x.rule AS rule, x.field AS field FROM v WHERE x IS NOT NULL
