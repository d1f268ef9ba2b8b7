"""Data quality: rule checks on events and movements, retries, lateness, export files.

Rule checks emit one row per (record, rule, field) broken.  Each record's
candidate violations are built as an array of nullable structs in a single
projection, compacted and exploded, so the checks are one pass over the data
with the two small dimension tables (stage model, status rules) joined by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import model
from quayside.functions.timecols import seconds_between, utc_date
from quayside.session import checkpoint_root
from quayside.sources.messages import top_level_fields
from quayside.sources.tables import dimension


def _violation(cond: Column, rule: str, field: str | None) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(field).cast("string").alias("field")))


def _domain_checks(stage_known: Column, status_known: Column, stage_col: str) -> list[Column]:
    """Out-of-domain checks shared by events and movements.

    Expects the joined columns ``_min_planned``, ``_max_planned``,
    ``_min_extra``, ``_max_extra`` and ``_reasons`` (NULL when the stage or
    status is unknown, which skips the rules that need them).
    """
    c = F.col
    p = c("system_pressure")
    planned, actual = c("planned_duration_hours"), c("actual_duration_hours")
    extra = actual.cast("long") - planned.cast("long")
    return [
        _violation(c(stage_col).isNotNull() & ~stage_known, "out_of_domain", stage_col),
        _violation(c("status").isNotNull() & ~status_known, "out_of_domain", "status"),
        _violation(c("container_type").isNotNull() & ~c("container_type").isin(*model.CONTAINER_TYPES),
                   "out_of_domain", "container_type"),
        _violation(c("zone").isNotNull() & ~c("zone").isin(*model.ZONES), "out_of_domain", "zone"),
        _violation(c("weight").isNotNull() & ~c("weight").between(model.WEIGHT_MIN, model.WEIGHT_MAX),
                   "out_of_domain", "weight"),
        _violation(p.isNotNull() & ~(p.between(model.PRESSURE_STEP, model.PRESSURE_MAX)
                                     & (F.pmod(p, F.lit(model.PRESSURE_STEP)) == 0)),
                   "out_of_domain", "system_pressure"),
        _violation(planned.isNotNull() & stage_known
                   & ~planned.between(c("_min_planned"), c("_max_planned")),
                   "out_of_domain", "planned_duration_hours"),
        _violation(planned.isNotNull() & actual.isNotNull() & status_known
                   & ~extra.between(c("_min_extra"), c("_max_extra")),
                   "out_of_domain", "actual_duration_hours"),
        _violation(c("failure_reason").isNotNull() & status_known
                   & ~F.array_contains(c("_reasons"), c("failure_reason")),
                   "out_of_domain", "failure_reason"),
    ]


def _with_rules(df: DataFrame, stage_col: str, stage_model: DataFrame, status_rules: DataFrame) -> DataFrame:
    stages = dimension(stage_model.select(
        F.col("stage").alias("_stage"), F.col("min_planned_hours").alias("_min_planned"),
        F.col("max_planned_hours").alias("_max_planned")))
    statuses = dimension(status_rules.select(
        F.col("status").alias("_status"), F.col("min_extra_hours").alias("_min_extra"),
        F.col("max_extra_hours").alias("_max_extra"), F.col("reasons").alias("_reasons")))
    return (df.join(stages, F.col(stage_col) == F.col("_stage"), "left")
              .join(statuses, F.col("status") == F.col("_status"), "left"))


def validate_events(parsed: DataFrame, stage_model: DataFrame, status_rules: DataFrame) -> DataFrame:
    """Every broken rule of every parsed event: unreadable, missing, out of domain, inconsistent.

    A rule with a NULL input is skipped, and so are the ranges and reasons of an
    unknown stage or status.  Whether fields agree is checked for any values.
    """
    c = F.col
    rows = _with_rules(parsed, "event_type", stage_model, status_rules)
    unreadable = ~F.greatest(*[c(f).isNotNull() for f in model.EVENT_FIELDS])
    stage_known, status_known = c("_stage").isNotNull(), c("_status").isNotNull()
    expected_category = F.when(c("event_type").contains("CUSTOMS"), "CUSTOMS").otherwise("OPERATIONS")
    expected_delay = F.greatest(c("actual_duration_hours").cast("long") - c("planned_duration_hours").cast("long"),
                                F.lit(0))
    checks = (
        [_violation(c(f).isNull(), "missing", f) for f in model.EVENT_FIELDS]
        + _domain_checks(stage_known, status_known, "event_type")
        + [
            _violation(c("event_category").isNotNull() & ~c("event_category").isin(*model.EVENT_CATEGORIES),
                       "out_of_domain", "event_category"),
            _violation(c("event_category").isNotNull() & c("event_type").isNotNull()
                       & (c("event_category") != expected_category), "inconsistent", "event_category"),
            _violation(c("delay_hours").isNotNull() & c("planned_duration_hours").isNotNull()
                       & c("actual_duration_hours").isNotNull()
                       & (c("delay_hours").cast("long") != expected_delay), "inconsistent", "delay_hours"),
            _violation(c("is_delayed").isNotNull() & c("status").isNotNull()
                       & (c("is_delayed") != (c("status") == model.DELAYED)), "inconsistent", "is_delayed"),
        ]
    )
    found = F.when(unreadable, F.array(F.struct(F.lit("unreadable").alias("rule"),
                                                F.lit(None).cast("string").alias("field"))))
    found = found.otherwise(F.array_compact(F.array(*checks)))
    return rows.select("msg_partition", "msg_offset", F.inline(found))


MOVEMENT_COLUMNS = [f.name for f in model.MOVEMENT_SCHEMA.fields]


def validate_movements(movements: DataFrame, stage_model: DataFrame, status_rules: DataFrame) -> DataFrame:
    """Broken rules of the movement export, with each movement loaded more than once."""
    c = F.col
    # Rows with one movement_id are copies of each other, so one of them
    # stands for the movement and the row count tells a repeated load.
    once = movements.groupBy("movement_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.any_value(m, True).alias(m) for m in MOVEMENT_COLUMNS if m != "movement_id"],
    )
    rows = _with_rules(once, "stage", stage_model, status_rules)
    stage_known, status_known = c("_stage").isNotNull(), c("_status").isNotNull()
    checks = (
        [_violation(c("_rows") > 1, "duplicate_load", None)]
        + [_violation(c(m).isNull(), "missing", m) for m in MOVEMENT_COLUMNS]
        + _domain_checks(stage_known, status_known, "stage")
    )
    return rows.select("movement_id", F.inline(F.array_compact(F.array(*checks))))


def movement_file_audit(movements: DataFrame) -> DataFrame:
    """Per export file: rows, distinct movements, rows loaded twice, missing units, late rows."""
    file_date = F.try_to_date(F.regexp_extract("source_file", r"tos_export/(\d{4}-\d{2}-\d{2})", 1),
                              "yyyy-MM-dd")
    rows = movements.select("source_file", "movement_id", "unit_number", "movement_time",
                            file_date.alias("file_date"))
    late = utc_date(F.col("movement_time")) < F.date_sub(F.col("file_date"), 1)
    agg = rows.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("movement_id").alias("distinct_movements"),
        F.count_if(F.col("unit_number").isNull()).alias("null_unit_rows"),
        F.count_if(late).alias("late_rows"),
        F.min("movement_time").alias("first_movement_time"),
        F.max("movement_time").alias("last_movement_time"),
    )
    return agg.select(
        "source_file", "file_date", "row_count", "distinct_movements",
        (F.col("row_count") - F.col("distinct_movements")).alias("duplicate_rows"),
        "null_unit_rows", "late_rows", "first_movement_time", "last_movement_time",
    )


def late_arrivals(parsed: DataFrame, lateness_seconds: float = 60.0) -> DataFrame:
    """Messages that reached the broker more than ``lateness_seconds`` after their event time."""
    lateness = seconds_between(F.col("event_time"), F.col("msg_timestamp"))
    limit_micros = int(round(lateness_seconds * 1_000_000))
    late = (F.unix_micros(F.col("msg_timestamp")) - F.unix_micros(F.col("event_time"))) > F.lit(limit_micros)
    return parsed.where(F.col("event_time").isNotNull() & late).select(
        "msg_partition", "msg_offset", "container_id", "event_type", "event_time", "msg_timestamp",
        lateness.alias("lateness_seconds"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct non-empty value: copies, earliest copy, first and last arrival.

    Grouping on the value bytes is a hash aggregate whose partial step
    collapses retries within a task; the earliest copy is the minimum of
    (timestamp, partition, offset) carried in one struct.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "key"))
    agg = (messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
           .groupBy("value").agg(
               first.alias("_first"),
               F.count(F.lit(1)).alias("copies"),
               F.max("timestamp").alias("last_timestamp"),
           ))
    return agg.select(
        "value",
        F.col("_first.key").alias("first_key"),
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.timestamp").alias("first_timestamp"),
        "last_timestamp",
    )


def message_field_inventory(messages: DataFrame) -> DataFrame:
    """Which top-level fields the readable messages carry, with which JSON types, how often and since when.

    Messages with the same fields and types count together before fields are taken
    apart, so the work after the first step depends on how many layouts there are.
    """
    shape = F.array_sort(F.array_distinct(F.transform(top_level_fields(F.col("value")), lambda e: F.struct(
        e["key"].alias("field"), e["json_type"].alias("value_type")))))
    checkpoint_root(messages.sparkSession)
    layouts = (messages.select("timestamp", F.explode(F.array(shape)).alias("layout")).where(F.col("layout").isNotNull())
               .groupBy("layout").agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                                      F.max("timestamp").alias("last_seen"))).checkpoint(eager=True)
    return (layouts.select(F.inline("layout"), "messages", "first_seen", "last_seen")
            .groupBy("field", "value_type").agg(F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"),
                                                F.max("last_seen").alias("last_seen"))
            .select("field", "value_type", "messages",
                    (F.col("messages") * 100 / layouts.select(F.sum("messages")).scalar()).alias("share_pct"),
                    "first_seen", "last_seen", F.col("field").isin(*model.EVENT_FIELDS).alias("event_field")))
