"""Reading the container event topic and decoding its messages.

A message is the envelope of a Kafka record (key, value, topic, partition,
offset, timestamp, timestampType).  Its value is one container event as a
UTF-8 JSON object.  Decoding is strict about types and lenient about damage:

* a value that is NULL, empty, not UTF-8, not JSON or not one complete JSON object gives
  a row whose 17 event fields are all NULL (the row is kept, so counts by
  broker position stay whole);
* otherwise a field is NULL when absent, JSON null or not of its type: integer
  fields take only JSON integers in range (12.5 or "6" give NULL), weight and
  pressure take any JSON number, is_delayed only true or false;
* event_time is NULL unless it reads ``yyyy-MM-ddTHH:mm:ss`` with an optional
  fraction of up to six digits, taken as UTC.

Parsing is one ``from_json`` per message with the declared schema, evaluated
once inside a generator however many fields a query reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import model
from quayside.functions.timecols import parse_utc_iso

# The event as it travels: event_time is text until it is validated.
WIRE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "event_time" else f.dataType)
     for f in model.EVENT_SCHEMA.fields]
)

# JSON options: numbers must be plain JSON numbers (no NaN / Infinity tokens,
# no leading zeros), text in double quotes, and a record that is not valid JSON is all NULL.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false", "allowSingleQuotes": "false",
                "mode": "PERMISSIVE"}


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored copy of the topic (Parquet) with the declared envelope schema.

    The stored layout sets how many tasks decode it; no message value is shuffled.
    """
    return spark.read.schema(model.ENVELOPE_SCHEMA).parquet(path)


def decode_envelope(envelope: DataFrame) -> DataFrame:
    """The message key and value as UTF-8 text, with the broker time."""
    return envelope.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("json_data"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


END = "_end"  # a field of the object put behind every message value


def decoded_objects(value: Column, schema: T.StructType | str) -> Column:
    """The JSON objects of a message value and one that marks its end; a message is one event only if ``is_one_object``.

    Inside an array, text after an object, a second object or a cut-off one makes the
    array unreadable or longer, or keeps the end from being read, which a plain object
    decode would not notice.
    """
    element = schema if isinstance(schema, str) else schema.simpleString()
    text = F.concat(F.lit("["), F.try_validate_utf8(value.cast("string")), F.lit(f',{{"{END}":true}}]'))
    return F.from_json(text, f"array<{element.removesuffix('>')},{END}:boolean>>", JSON_OPTIONS)


def is_one_object(objects: Column) -> Column:
    """Whether a decoded message value is one complete JSON object."""
    return F.coalesce((F.size(objects) == 2) & F.get(objects, F.lit(1))[END], F.lit(False))


def top_level_fields(value: Column) -> Column:
    """The fields of a message value as an array of (key, json_type), repeated names included; NULL if it isn't one object.

    A letter put in front of every string's text tells strings from other values once
    all are read as text: numbers, literals, objects and arrays never begin with it.
    """
    marked = F.regexp_replace(F.try_validate_utf8(value.cast("string")), r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', '"s$1"')
    objects = F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"s{END}":true}}]')), "array<map<string,string>>", JSON_OPTIONS)

    def entry(e: Column) -> Column:
        v = e["value"]
        kind = (F.when(v.isNull(), "null").when(v.startswith("s"), "string").when(v.startswith("{"), "object")
                .when(v.startswith("["), "array").when(v.isin("true", "false"), "boolean")
                .when(v.rlike("^-?[0-9]+$"), "integer").otherwise("decimal"))
        return F.struct(F.substring(e["key"], 2, 1 << 30).alias("key"), kind.alias("json_type"))

    def fields(both: Column) -> Column:
        whole = (F.size(both) == 2) & F.get(both, F.lit(1))[f"s{END}"].isNotNull()
        return F.when(whole, F.transform(F.map_entries(both[0]), entry))

    return F.transform(F.array(objects), fields)[0]  # decoded once


def only_object(objects: str, field: str) -> Column:
    """A field of the one object in column ``objects``; NULL if there is none or more than one."""
    return F.when(is_one_object(F.col(objects)), F.col(objects)[0][field])


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def _typed(field: T.StructField) -> Column:
    c = only_object("_objects", field.name)
    if field.name == "event_time":
        c = parse_utc_iso(c)
    elif isinstance(field.dataType, T.DoubleType):
        c = _finite(c)
    return c.alias(field.name)


def parse_events(envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: broker position and the 17 event fields.

    Works on batch and streaming envelopes alike.  Retried copies and
    unreadable values stay as rows of their own.  ``keep`` names envelope
    columns to carry through unchanged (after the event fields).

    The JSON is decoded once per message inside a generator (``explode`` of a
    one-element array).  Filters on event fields cannot be pushed below a
    generator, so a query that filters on, say, event_time still decodes each
    value once instead of once in the filter and again in the projection.
    """
    objects = decoded_objects(F.col("value"), WIRE_SCHEMA)
    decoded = envelope.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        *[F.col(k).alias(f"_keep_{k}") for k in keep],
        F.explode(F.array(objects)).alias("_objects"),
    )
    return decoded.select(*model.POSITION_FIELDS, *[_typed(f) for f in model.EVENT_SCHEMA.fields],
                          *[F.col(f"_keep_{k}").alias(k) for k in keep])


def is_readable() -> Column:
    """True when at least one event field decoded to a non-NULL value."""
    return reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in model.EVENT_FIELDS])


def read_parsed_events(spark: SparkSession, messages_path: str) -> DataFrame:
    """Parsed events of a stored topic copy."""
    return parse_events(read_messages(spark, messages_path))
