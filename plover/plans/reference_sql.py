"""DuckDB SQL stating what each report returns, kept beside the jobs as a cross-check.

Each ``sql/<name>.sql`` file is a query over the tables registered as views under their own
names (``tweets``, ``messages``, ``raw_tweets``, ``processed_tweets``, ``analytics_data``).
:func:`reference_sql` returns it with the shared ``event_time`` macro defined first.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "_event_time.sql"


def _read(name: str) -> str:
    return resources.files("plover.plans").joinpath("sql", name).read_text(encoding="utf-8")


def names() -> list[str]:
    files = resources.files("plover.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The named query, preceded by the macros it may use (several statements; the last one
    is the query)."""
    return "SET TimeZone = 'UTC';\n" + _read(_PRELUDE) + "\n" + _read(f"{name}.sql")
