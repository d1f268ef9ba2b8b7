"""The fields of messages, their JSON types, and what doesn't count as a message."""

from __future__ import annotations

import datetime as dt

from quayside import model
from quayside.operators.quality import message_field_inventory

from events import BASE_TIME


def inventory(spark, values):
    rows = [(None, v, "events", 0, i, BASE_TIME + dt.timedelta(minutes=i), 0) for i, v in enumerate(values)]
    return {(r.field, r.value_type): r for r in message_field_inventory(spark.createDataFrame(rows, model.ENVELOPE_SCHEMA)).collect()}


def test_fields_types_and_times(spark):
    # Made-up messages: every JSON type, escapes, numbers beyond 64 bits, a repeated name, and damaged ones.
    long_text = b'{"note": "' + b'\\n\\"x' * 200_000 + b'"}'
    values = [b'{"zone": "6", "weight": 6, "a \\"b\\"": null, "Zone": [1, "}"], "\\u00e9": {"a": 1, "a": 2}}',
              b'{"zone": "{x", "weight": 6.0, "ok": true, "big": 123456789012345678901234567890123456789012345}',
              b' {"weight": 1e3, "zone": "null", "zone": "s", "zone": 1}\n', b"{}", long_text,
              b"", None, b"[1]", b'{"zone": "x"} {"zone": "y"}', b'{"zone": "x"}]', b'{"zone": "x"', b"{'zone': 'x'}", b'{"zone": "\xff"}',
              b'{"zone": 01}', b'{"zone": NaN}', b"null"]
    found = inventory(spark, values)
    assert {k: r.messages for k, r in found.items()} == {
        ("zone", "string"): 3, ("zone", "integer"): 1, ("weight", "integer"): 1, ("weight", "decimal"): 2, ('a "b"', "null"): 1,
        ("Zone", "array"): 1, ("é", "object"): 1, ("ok", "boolean"): 1, ("big", "integer"): 1, ("note", "string"): 1}
    zone = found["zone", "string"]
    assert (zone.share_pct, zone.first_seen, zone.last_seen, zone.event_field) == (60.0, BASE_TIME, BASE_TIME + dt.timedelta(minutes=2), True)
    assert not found["Zone", "array"].event_field
    assert inventory(spark, []) == inventory(spark, [b"{}"]) == {}
