"""Container events from the terminal system's movement export.

The export has no event or container ids and no derived fields.  These
operators derive them by the event rules: category from the stage name, delay
as the hours beyond plan, delayed flag from the status; events numbered in time
order and containers named in order of first appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import model
from quayside.operators.ordering import global_position, in_ordered_buckets

# Units are numbered in blocks of this many consecutive first sequence ids.
SEQUENCE_BLOCK = 1_000_000


def derived_columns() -> dict:
    """event_category, delay_hours and is_delayed from stage, durations and status."""
    stage, status = F.col("stage"), F.col("status")
    planned, actual = F.col("planned_duration_hours"), F.col("actual_duration_hours")
    return {
        "event_category": F.when(stage.contains("CUSTOMS"), "CUSTOMS")
                           .when(stage.isNotNull(), "OPERATIONS"),
        "delay_hours": F.when(actual.isNotNull() & planned.isNotNull(),
                              F.greatest(actual.cast("long") - planned.cast("long"), F.lit(0)).cast("int")),
        "is_delayed": status == model.DELAYED,
    }


def derive_event_fields(movements: DataFrame) -> DataFrame:
    """Every movement row (repeated loads included) with its derived event fields."""
    d = derived_columns()
    return movements.select(
        "movement_id", "stage", "status", "planned_duration_hours", "actual_duration_hours",
        d["event_category"].alias("event_category"), d["delay_hours"].alias("delay_hours"),
        d["is_delayed"].alias("is_delayed"),
    )


def distinct_movements(movements: DataFrame) -> DataFrame:
    """One row per movement_id; rows sharing a movement_id are copies of one load."""
    return movements.dropDuplicates(["movement_id"])


def assign_identifiers(movements: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per movement_id: sequence_id by (movement_time, NULL last; movement_id), and the unit's CONT_ name.

    Names follow the order in which units first appear; a movement without a
    unit has none.  Both numberings are global orders computed bucket by bucket
    (see ``operators.ordering``) on the three columns they need: movements by
    ranges of their full order key, so even one timestamp shared by a large
    share of the export is spread over many tasks, and units by blocks of
    consecutive first sequence ids.
    """
    order = [F.col("movement_time").asc_nulls_last(), F.col("movement_id").asc()]
    rows = in_ordered_buckets(
        distinct_movements(movements).select("movement_id", "unit_number", "movement_time"), order, buckets)
    numbered = global_position(rows, F.col("_bucket"), order, "sequence_id").drop("movement_time")
    with_unit = numbered.where(F.col("unit_number").isNotNull())
    firsts = with_unit.groupBy("unit_number").agg(F.min("sequence_id").alias("_first_seq"))
    units = global_position(
        firsts, F.floor(F.col("_first_seq") / F.lit(SEQUENCE_BLOCK)).cast("long"),
        [F.col("_first_seq").asc()], "_unit_no")
    names = units.select("unit_number", F.format_string("CONT_%05d", F.col("_unit_no")).alias("container_id"))
    # Movements without a unit stay out of the join, which would gather them in one task.
    unnamed = numbered.where(F.col("unit_number").isNull()).withColumn("container_id", F.lit(None).cast("string"))
    return with_unit.join(names, "unit_number").unionByName(unnamed)


def build_events_from_movements(movements: DataFrame) -> DataFrame:
    """Full container events from the export: ids, derived fields and copied attributes."""
    ids = assign_identifiers(movements).select(F.col("movement_id").alias("_id"), "sequence_id", "container_id")
    ided = distinct_movements(movements).join(ids, F.col("movement_id").eqNullSafe(F.col("_id")))
    d = derived_columns()
    return ided.select(
        "sequence_id", "container_id",
        F.col("stage").alias("event_type"),
        d["event_category"].alias("event_category"),
        F.col("movement_time").alias("event_time"),
        "container_type", "shipping_line", "zone", "weight", "port_name",
        "planned_duration_hours", "actual_duration_hours",
        d["delay_hours"].alias("delay_hours"),
        "system_pressure", "status", "failure_reason",
        d["is_delayed"].alias("is_delayed"),
    )
