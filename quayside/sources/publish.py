"""Publishing container events as topic messages.

An event becomes a message keyed by its container id whose value is a JSON
object of the 17 event fields.  NULL fields are written as JSON null and the
event time as ISO-8601 UTC with exactly six fraction digits, so decoding the
value with ``sources.messages.parse_events`` gives back the same 17 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import model

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def encode_events(events: DataFrame) -> DataFrame:
    """(key, value) messages for events with the 17 event fields."""
    fields = [F.col(f) for f in model.EVENT_FIELDS]
    return events.select(
        F.col("container_id").cast("binary").alias("key"),
        F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS).cast("binary").alias("value"),
    )


def publish(messages: DataFrame, fmt: str, options: dict, topic: str = model.EVENT_TOPIC) -> None:
    """Write (key, value) messages to the event topic, or to files.

    ``fmt="kafka"`` sends with ``acks=all`` and the idempotent producer, so
    broker retries never duplicate a message; any other format writes files
    (for example Parquet) with the same two columns at ``options["path"]``.
    A folder takes one publication: writing to one that exists is an error, so
    running a job again never adds the same messages twice.
    """
    if fmt == "kafka":
        opts = {"kafka.acks": "all", "kafka.enable.idempotence": "true", "topic": topic}
        opts.update(options)
        messages.write.format("kafka").options(**opts).save()
    else:
        messages.write.mode("error").format(fmt).options(**options).save()
