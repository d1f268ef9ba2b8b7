"""DuckDB statements of what the batch queries return, used to check them.

Each ``<query>.sql`` file states one query over the stored tables (registered
as views under their table names).  ``parsed_events.sql`` and
``enriched_events.sql`` define the decoded and enriched event rows that the
query statements read as ``parsed`` and ``enriched``.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("parsed_events", "enriched_events")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(query: str) -> str:
    """The full DuckDB statement for ``query`` with the shared event rows in front."""
    body = _text(query).strip().rstrip(";")
    return (f"WITH parsed AS ({_text('parsed_events')}),\n"
            f"enriched AS ({_text('enriched_events')})\n"
            f"SELECT * FROM (\n{body}\n) AS result")


def oracle_queries() -> dict[str, str]:
    """All statements by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                   if p.name.endswith(".sql") and p.name[:-4] not in SHARED)
    return {n: statement(n) for n in names}
