"""The results of the queries, stated a second time in plain DuckDB SQL. The tests compare the two.

``<query>.sql`` reads the tables by name. It may also read the relations in ``shared/<relation>.sql``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """A self-contained statement for each query that has one."""
    return {
        name: with_shared_relations(text)
        for name, text in _read_sql_files(files(__name__)).items()
    }


def with_shared_relations(text: str) -> str:
    """The statement preceded by the shared relations that it reads, directly or through one another."""
    shared = _read_sql_files(files(__name__) / "shared")
    needed: dict[str, str] = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared and name not in needed:
                visit(shared[name])
                needed[name] = f"{name} AS (\n{shared[name]})"

    visit(text)
    return (
        "WITH " + ",\n".join(needed.values()) + f"\nSELECT * FROM (\n{text})"
        if needed
        else text
    )


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    found = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in found
    }
