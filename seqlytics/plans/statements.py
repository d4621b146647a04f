"""Load the DuckDB reference queries that specify each analysis's result in plain SQL.

Each statement is stored in a ``sql`` directory, in a file named after its result. A first line of the form
``-- uses: other, another`` declares dependencies, whose results can then be referenced by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent


def load_statement(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Return the named statement with its transitive dependencies included as common table expressions."""
    paths = {
        path.stem: path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str) -> None:
        sql = paths[statement_name].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(statement_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
