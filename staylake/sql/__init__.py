"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the query's result directly from the
tables registered as views under their names; tests compare the Spark job
with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
