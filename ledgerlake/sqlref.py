"""DuckDB reference SQL kept beside the operators, used to test them.

Each ``<name>.sql`` file next to an operator module states, in plain SQL
over the stored tables (one view per table), what the query of that name
returns with its default parameters.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Every reference SQL file in the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return reference_sql_files()[name].read_text()
