"""Reference DuckDB SQL for each query, which the tests use to compute expected results.

A query's SQL is stored next to its module, in ``sql/<function name>.sql``. A ``${name}`` placeholder
expands to the shared fragment ``functions/sql/<name>.sql``. Queries whose ids or estimates are not
fully specified have no SQL file under their own name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent / "functions" / "sql"


def spec_sql(query: Callable, name: str | None = None) -> str | None:
    """Load a query function's reference SQL, or the sibling file ``name``. Return ``None`` if it is missing."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def load_sql_fragment(name: str) -> str:
    """Load and render a shared SQL fragment."""
    return _render_sql_template(_FRAGMENTS_DIR / f"{name}.sql")


def _render_sql_template(path: Path) -> str:
    sql = re.sub(r"(?m)^--.*\n", "", path.read_text(encoding="utf-8")).strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_fragment(match[1]), sql)
