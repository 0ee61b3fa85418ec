"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

``warehouse_prelude.sql`` restates cleaning, the tables, the metrics join, scoring
and the view as common table expressions over the raw tables registered under
their own names; each ``<query>.sql`` is the final SELECT of one query.  Tests run
them in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "warehouse_prelude")


def reference_sql(name: str) -> str:
    """Prelude plus the final SELECT of query ``name``."""
    prelude = (_HERE / "warehouse_prelude.sql").read_text()
    return prelude.rstrip() + "\n" + (_HERE / f"{name}.sql").read_text()
