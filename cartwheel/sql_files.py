"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each query's SQL is stored next to its module, as `<function name>.sql`. It favours clarity over
scalability, so that it can serve as a specification and as an independent check.

A statement can include shared SQL from this package's `operators` directory as a subquery:
`{typed_events:event_intake}` expands to `typed_events.sql` with `event_intake` as its `{source}`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators"


def sql_for(query: Callable) -> str | None:
    """Return the query's equivalent reference SQL, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        _expand_subqueries(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def _expand_subqueries(statement: str) -> str:
    def render_subquery(match: re.Match) -> str:
        template = (_SHARED_SQL_DIR / f"{match['name']}.sql").read_text(
            encoding="utf-8"
        )
        return f"({_expand_subqueries(template.replace('{source}', match['source']))})"

    return re.sub(
        r"\{(?P<name>[a-z_]+):(?P<source>[a-z_]+)\}", render_subquery, statement
    )
