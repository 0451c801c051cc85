"""DuckDB SQL reference implementations of the jobs under their default settings.

Each file is named for what it computes, and references input tables or other files by name. The queries use
date spines and joins where the jobs use windows, bitmasks and folds, so the tests that compare the two
cross-check independent implementations.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_definitions() -> dict[str, str]:
    sql_dirs = (
        files("wattloom") / package / "sql" for package in ("plans", "streaming")
    )
    scripts = (
        entry
        for sql_dir in sql_dirs
        for entry in sql_dir.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    direct_deps = sorted(
        _load_definitions().keys()
        & re.findall(r"(?:FROM|JOIN) (\w+)", _load_definitions()[name])
    )
    return {
        node: deps
        for table in direct_deps
        for node, deps in _resolve_dependencies(table).items()
    } | {name: direct_deps}


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs in topological order."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
