"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is one query in DuckDB's dialect over views named
after the stored tables; it states what the Spark job of the same name must
return (as a multiset of rows) and is used to test it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("loopwise.plans") / "sql"
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8").strip()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
