"""Reference SQL for the jobs whose results SQL can state.

Each ``<job>.sql`` file in this folder is a DuckDB query over the data
folder's tables, registered as views under their table names.  Tests compare
the job's rows with the query's rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
