"""Reference SQL for queries whose result SQL can state.

Each ``<query>.sql`` file sits beside the module that implements the query.
The SQL runs over the input tables registered as views under their own
names (DuckDB dialect) and is used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("reelhouse.operators", "reelhouse.plans", "reelhouse.sources", "reelhouse.streaming")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of the library."""
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
