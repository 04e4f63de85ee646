"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark jobs.

Each ``<name>.sql`` file contains one SELECT over the raw tables. A ``-- uses: a, b`` line declares
the files it depends on, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]


def find_sql_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the SQL files in the package and any extra folders, keyed by file stem."""
    folders = [_PACKAGE_DIR, *extra_folders]
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def build_sql_query(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    paths, ctes = find_sql_files(extra_folders), {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
