"""Reference SQL for the jobs, as plain DuckDB queries over the stored tables.

Each ``.sql`` file beside the operator modules states, independently of the
Spark code, what one job returns.  The tests run it with DuckDB over the
same Parquet tables (registered as views under their table names) and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job that has reference SQL."""
    folder = resources.files("sensorlens.operators") / "sql"
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
