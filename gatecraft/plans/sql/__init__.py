"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``<query>.sql`` file states in plain SQL what the job of the same name
returns, over views named after the tables. Tests run it in DuckDB and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``query name -> SQL text`` for every bundled reference query."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
