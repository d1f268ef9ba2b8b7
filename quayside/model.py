"""Schemas and domain constants of the container event model.

A container event is one container finishing one stage of its flow through the
port.  Events travel on a topic as UTF-8 JSON objects keyed by container id;
the envelope columns are those of a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic message as a Kafka source (or a replay of one) delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The 17 event fields, in wire order.  event_time travels as ISO-8601 text and
# is typed separately (see sources.messages).  sequence_id is 64-bit because
# producer counters run past 2^31 - 1.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("sequence_id", T.LongType()),
        T.StructField("container_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("container_type", T.StringType()),
        T.StructField("shipping_line", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("port_name", T.StringType()),
        T.StructField("planned_duration_hours", T.IntegerType()),
        T.StructField("actual_duration_hours", T.IntegerType()),
        T.StructField("delay_hours", T.IntegerType()),
        T.StructField("system_pressure", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("is_delayed", T.BooleanType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Broker position of a message; (msg_partition, msg_offset) identifies it.
POSITION_FIELDS = ["msg_partition", "msg_offset", "msg_timestamp"]

# Arrival order of messages: broker time, then position.
ARRIVAL_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]

PARSED_FIELDS = POSITION_FIELDS + EVENT_FIELDS

# The eight per-event features added by enrichment, in output order.
FEATURE_FIELDS = [
    "operation_state",
    "delay_severity",
    "pressure_level",
    "stage_efficiency_ratio",
    "is_bottleneck",
    "risk_score",
    "customs_risk",
    "progress_pct",
]

ENRICHED_FIELDS = PARSED_FIELDS + FEATURE_FIELDS

# Stages of the container flow, in flow order (step 0 to 7).
STAGES = [
    "VESSEL_ARRIVED",
    "CONTAINER_DISCHARGED",
    "YARD_ENTER",
    "CUSTOMS_SUBMITTED",
    "CUSTOMS_INSPECTED",
    "CUSTOMS_CLEAR",
    "GATE_OUT",
    "DELIVERED",
]

# Progress percentage reported for each stage, in flow order.
STAGE_PROGRESS_PCT = {
    "VESSEL_ARRIVED": 10,
    "CONTAINER_DISCHARGED": 25,
    "YARD_ENTER": 40,
    "CUSTOMS_SUBMITTED": 55,
    "CUSTOMS_INSPECTED": 70,
    "CUSTOMS_CLEAR": 85,
    "GATE_OUT": 95,
    "DELIVERED": 100,
}

DELIVERED = "DELIVERED"

# Stage outcomes.
SUCCESS, DELAYED, FAILED, HOLD = "SUCCESS", "DELAYED", "FAILED", "HOLD"
STATUSES = [SUCCESS, DELAYED, FAILED, HOLD]

# Operation state label per status; any other status is UNKNOWN.
OPERATION_STATES = {
    "SUCCESS": "NORMAL_FLOW",
    "DELAYED": "PORT_DELAY",
    "FAILED": "OPERATION_FAILED",
    "HOLD": "UNDER_REVIEW",
}

# Failure reasons that mark an event as a customs risk, at any stage.
CUSTOMS_RISK_REASONS = [
    "WAITING_MANUAL_REVIEW",
    "DOCUMENT_VERIFICATION",
    "INSPECTION_BACKLOG",
    "CUSTOMS_REJECTED",
]

MANUAL_REVIEW_REASON = "WAITING_MANUAL_REVIEW"

# Allowed values of the categorical event fields.
EVENT_CATEGORIES = ["CUSTOMS", "OPERATIONS"]
CONTAINER_TYPES = ["20FT", "40FT"]
ZONES = ["BERTH_A", "BERTH_B", "YARD_1", "YARD_2", "CUSTOMS_AREA"]

# Allowed gross weight and port pressure (pressure moves in steps of 2.5).
WEIGHT_MIN, WEIGHT_MAX = 5000.0, 30000.0
PRESSURE_STEP, PRESSURE_MAX = 2.5, 100.0

# The topic the processor reads.
EVENT_TOPIC = "container_events"

# Schemas of the two dimension tables that describe the flow.
STAGE_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("min_planned_hours", T.IntegerType()),
        T.StructField("max_planned_hours", T.IntegerType()),
        T.StructField("base_delay_probability", T.DoubleType()),
        T.StructField("is_terminal", T.BooleanType()),
    ]
)

STATUS_RULES_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("min_extra_hours", T.IntegerType()),
        T.StructField("max_extra_hours", T.IntegerType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("unit_number", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("movement_time", T.TimestampType()),
        T.StructField("container_type", T.StringType()),
        T.StructField("shipping_line", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("port_name", T.StringType()),
        T.StructField("planned_duration_hours", T.IntegerType()),
        T.StructField("actual_duration_hours", T.IntegerType()),
        T.StructField("system_pressure", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)
