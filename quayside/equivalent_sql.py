"""DuckDB reference queries that reproduce the jobs' results from the landed tables.

Queries live in the ``sql`` directories next to the jobs and are named after what they compute.
Tests compare job output against them. A ``-- uses: a, b`` directive declares query dependencies.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_texts())


def build_query(name: str) -> str:
    """Build a self-contained version of the named query, with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_texts()[cte]})" for cte in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    deps = [
        dep
        for line in _USES_DIRECTIVE_RE.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    graph = {name: deps}
    for dep in deps:
        graph |= _build_dependency_graph(dep)
    return graph
