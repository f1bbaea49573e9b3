"""Reference implementations of the queries in DuckDB SQL.

Each ``sql/<area>/<name>.sql`` file is a single SELECT that references input tables and other definitions by
name. The definitions are written for clarity rather than scale; the tests validate the Spark jobs against them.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlDefinitions:
    """Registry of the built-in SQL definitions and those in any additional folders."""

    def __init__(self, *folders: Path):
        paths = (
            path
            for folder in (SQL_FOLDER, *folders)
            for path in sorted(folder.rglob("*.sql"))
        )
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement for ``name``, with all its dependencies as CTEs."""
        cte_names = TopologicalSorter(self._dependencies(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _dependencies(self, name: str) -> dict[str, list[str]]:
        graph = {
            name: [
                ref
                for ref in _TABLE_REFERENCE_PATTERN.findall(self._texts[name])
                if ref in self
            ]
        }
        for dependency in graph[name]:
            graph |= self._dependencies(dependency)
        return graph
