"""DuckDB SQL that states the expected result of a job from the raw tables.

Each ``sql/<job>.sql`` holds the final SELECT of one job; it builds on the
common table expressions in ``sql/_warehouse_views.sql``, which restate the
warehouse rules (cleaning, first-title-wins members, rating genre, key
lookups) over the tables ``movies``, ``ratings`` and ``tags``.  Tests run
both engines and compare.  Jobs whose output holds open surrogate-key
values or estimates have no file.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def warehouse_views_sql() -> str:
    """The WITH clause restating the warehouse over the raw tables."""
    return (_DIR / "_warehouse_views.sql").read_text()


def with_warehouse_views(select: str) -> str:
    """A complete query: the warehouse views followed by ``select``."""
    return f"{warehouse_views_sql()}\n{select}"


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    return with_warehouse_views((_DIR / f"{name}.sql").read_text())
