"""Plain-SQL statements of what several jobs compute, for cross-checking.

Each ``<job>.sql`` file states the job's result directly (range joins,
correlated subqueries, self-joins) over the landed tables registered as
views under their table names, in the DuckDB dialect. The Spark jobs use
different, scalable plans; tests run both and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``.

    A ``{other}`` placeholder is replaced by the text of ``other.sql`` so a
    statement can build on a mart's statement as a subquery.
    """
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: statement(m.group(1)), text)


def names() -> list[str]:
    """Jobs that have a SQL statement; ``outage_spans`` is a part of several."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "outage_spans")
