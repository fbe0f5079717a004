"""Reference SQL of the jobs, for DuckDB over the same tables registered as views.

Each ``<job>.sql`` file beside the job modules states in plain SQL what the
job of the same name returns; the test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
