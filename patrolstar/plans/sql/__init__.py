"""Reference SQL (DuckDB dialect) stating what the jobs return.

`warehouse_prelude.sql` writes the whole load as common table expressions
over the five landing tables; each `<job>.sql` holds the final SELECT of
one job.  Tests run them with DuckDB and compare the Spark results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PRELUDE = "warehouse_prelude"


def prelude() -> str:
    return (HERE / f"{PRELUDE}.sql").read_text()


def query_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != PRELUDE)


def reference_sql() -> dict[str, str]:
    """Complete statements per job: the prelude followed by its SELECT."""
    base = prelude()
    return {name: base + "\n" + (HERE / f"{name}.sql").read_text() for name in query_names()}
