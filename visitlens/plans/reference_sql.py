"""DuckDB reference SQL for the table queries, used to check the Spark plans.

Each query's SQL sits beside this module as ``<query>.sql``. Its first line
names the shared CTE file it extends (``-- uses: annotated_click_lines`` or
``-- uses: split_merge_lines``); those CTEs are put in front of it.
The SQL reads views named ``click_lines``, ``host_rules`` and ``merge_lines``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    first, _, rest = body.partition("\n")
    if first.startswith("-- uses:"):
        shared = (_HERE / f"{first.split(':', 1)[1].strip()}.sql").read_text(encoding="utf-8")
        return f"{shared.rstrip()}\n{rest}"
    return body


def available() -> list[str]:
    shared = {"annotated_click_lines", "split_merge_lines"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
