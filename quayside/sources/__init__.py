"""Sources and sinks: topic envelopes, parsing, stored tables, writers."""

from quayside.sources.messages import (
    is_readable,
    parse_events,
    read_messages,
    read_parsed_events,
)

__all__ = ["is_readable", "parse_events", "read_messages", "read_parsed_events"]
