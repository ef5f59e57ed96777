"""Reference implementations of the queries in DuckDB SQL, for verifying results without Spark.

Each statement is a ``.sql`` file next to the corresponding Spark code. It reads the input tables by
name and includes other statements as ``{{name}}``. The statements are deliberately naive (all-pairs
joins, whole-table windows), so they are independent of the Spark plans but only suitable for small
datasets.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
