"""DuckDB reference queries, stored alongside the jobs, that define expected results independently of Spark.

Jobs never run these queries; tests compare their results with the Spark output. Within a query,
`{{name}}` expands to the contents of `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `name.sql` exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load `name.sql` and expand its placeholders into a self-contained query over the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
