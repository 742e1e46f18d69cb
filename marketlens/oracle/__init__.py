"""DuckDB SQL that states what some queries return, used by the tests as an independent check.

Each statement runs over the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLE_SQL = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
