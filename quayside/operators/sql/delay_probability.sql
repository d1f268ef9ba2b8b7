SELECT msg_partition, msg_offset, event_type, system_pressure, m.base_delay_probability,
       least(0.95e0, m.base_delay_probability + system_pressure / 100e0 * 0.30e0) AS adjusted_delay_probability,
       least(least(0.95e0, m.base_delay_probability + system_pressure / 100e0 * 0.30e0), 0.90e0) AS effective_delay_probability
FROM parsed p JOIN stage_model m ON p.event_type = m.stage
