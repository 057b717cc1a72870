"""Reference SQL for reports whose result SQL can state exactly.

Each ``sql/<report>.sql`` file is a DuckDB query over the raw tables
registered as views under their table names (``comment_archive``,
``comment_feed``, ``articles``). Shared typing steps live in their own files
(``typed_archive.sql``, ``typed_feed.sql``) and are bound as the CTEs
``typed`` and ``feed_typed``. The test suite runs these queries next to the
Spark reports and compares the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Shared steps, each bound as a CTE of that name when a query refers to it;
# later steps may refer to earlier ones.
_SHARED = {
    "typed": "typed_archive.sql",
    "feed_typed": "typed_feed.sql",
    "valid": "influence_valid.sql",
    "direct_credit": "direct_credit_rows.sql",
    "nested_credit": "nested_credit_rows.sql",
    "feed_ok": "feed_accepted_rows.sql",
    "feed_valid": "feed_influence_valid.sql",
    "feed_direct": "feed_direct_credit_rows.sql",
    "feed_nested": "feed_nested_credit_rows.sql",
    "feed_contrib": "feed_contributions.sql",
}


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    shared = set(_SHARED.values())
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name not in shared)


def reference_sql(name: str) -> str:
    """The self-contained reference query of one report."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    needed = body
    chosen = {}
    for cte, file_name in reversed(list(_SHARED.items())):
        path = SQL_DIR / file_name
        if re.search(rf"\b{cte}\b", needed) and path.exists():
            chosen[cte] = path.read_text()
            needed += chosen[cte]
    ctes = [f"{cte} AS (\n{chosen[cte]}\n)" for cte in _SHARED if cte in chosen]
    prefix = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return f"{prefix}SELECT * FROM (\n{body}\n) AS report"
