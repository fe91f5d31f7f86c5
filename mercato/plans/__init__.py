"""Composed jobs of the sales consolidation engine, and the reference SQL
(DuckDB dialect, one ``sql/<query>.sql`` file each) that states what some of
them return."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, over tables registered under their names."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
