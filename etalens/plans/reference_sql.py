"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``sql/<job>.sql`` file computes the result of the job of that name over
views named after the tables.  Four shared results may be read by name and
are added as common table expressions when a file uses them: ``cleaned``
(the cleaned delivery table), ``cleaned_ids`` (cleaned rows with their
chronological id ``id``, position ``rn`` and row count ``n``) and ``scored``
(those rows with the candidate ETA rule's phase, estimate and error) and
``built`` (the warehouse rows built from the cleaned rows).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared results, each of which may read the ones before it.
SHARED = (
    ("cleaned", "cleaned_orders.sql"),
    ("cleaned_ids", "cleaned_ids.sql"),
    ("scored", "scored_orders.sql"),
    ("built", "built_warehouse.sql"),
)


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _uses(query: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", query) is not None


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``, self-contained."""
    query = _body((SQL_DIR / f"{job}.sql").read_text())
    deepest = max((i for i, (name, _) in enumerate(SHARED) if _uses(query, name)), default=-1)
    if deepest < 0:
        return query
    ctes = ",\n".join(f"{name} AS (\n{_body((SQL_DIR / f).read_text())}\n)" for name, f in SHARED[: deepest + 1])
    if query[:4].upper() == "WITH":
        return f"WITH {ctes},{query[4:]}"
    return f"WITH {ctes}\n{query}"


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    shared = {f for _, f in SHARED}
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.name not in shared}
