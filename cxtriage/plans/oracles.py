"""Reference SQL of the jobs, for checking them against DuckDB.

Each ``<job>.sql`` file in this folder states in plain SQL what the job of
the same name returns, over the tables registered as views under their
names.  Only jobs whose result SQL can state exactly have one.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
