"""Reference SQL queries for the jobs, written in DuckDB's dialect against the input tables.

Each query lives in a ``.sql`` file next to its job and is the simplest expression of what the job
computes at scale. The tests compare their results. ``{{name}}`` includes another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the files it references."""
    path = next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(name)
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", path.read_text()
    )
