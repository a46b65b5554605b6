"""DuckDB SQL reference implementations of the exact queries, run on the extract's tables.

The statements favour readability over performance, and tests check the Spark queries against them.
`{{name}}` is a placeholder for the statement in `name.sql`. To apply a layer to a different input,
a statement wraps it in a `WITH` clause that redefines `service_requests`.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL statement `name` with its placeholders expanded."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()
