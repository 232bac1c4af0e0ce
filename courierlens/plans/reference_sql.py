"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``sql/<job>.sql`` file is one SELECT over the landed tables registered as views under
their table names. The files restate each job's definition independently of the Spark code, with
rounding done in exact integer arithmetic as the jobs do.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("courierlens.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
