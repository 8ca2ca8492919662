"""Reference implementations of the queries in plain DuckDB SQL.

Each `sql/<name>.sql` is a single SELECT that defines a result as simply as possible, with no
regard for scale. The tests validate the Spark jobs against them. A statement references raw tables
by name, and may reference any other statement by its file name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).parent


class PlainSql:
    """Loads the SQL statements under the given folders and resolves their dependencies."""

    def __init__(self, *folders: Path):
        files = [
            file
            for folder in folders or [LIBRARY_FOLDER]
            for file in sorted(folder.rglob("*.sql"))
        ]
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip() for file in files
        }
        self.names = list(self._texts)

    def steps(self, name: str) -> dict[str, str]:
        """Return the statement `name` and its transitive dependencies in topological order."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            referenced_tables = re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[current]
            )
            dependencies[current] = [
                table
                for table in dict.fromkeys(referenced_tables)
                if table in self._texts
            ]
            pending += [
                table for table in dependencies[current] if table not in dependencies
            ]
        return {
            step: self._texts[step]
            for step in TopologicalSorter(dependencies).static_order()
        }

    def statement(self, name: str) -> str:
        """Build a self-contained query for `name`, with each of its `steps` as a CTE."""
        ctes = [
            f"{step} AS MATERIALIZED (\n{sql}\n)"
            for step, sql in self.steps(name).items()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
