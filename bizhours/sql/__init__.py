"""SQL statements of what the jobs compute, for checking them against an independent engine.

Each ``<name>.sql`` file is a single DuckDB SELECT over the stored tables registered as views
``business`` and ``review``; it states a job's result without sharing any of its code.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of every statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
