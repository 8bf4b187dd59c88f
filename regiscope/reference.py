"""Reference SQL of the queries, in the DuckDB dialect, for checking results in another engine.

Each query's SQL lives in a `.sql` file named after it, beside the module that computes
it.  A file may start with `-- requires: a, b` naming other queries whose results it
reads as relations; `reference_sql` puts those in front as common table expressions.
The SQL reads the input tables as relations named after their Parquet files.
"""

from __future__ import annotations

import os
import re

_ROOT = os.path.dirname(os.path.abspath(__file__))
_REQUIRES = re.compile(r"^--\s*requires:\s*(.+)$", re.MULTILINE)


def _files() -> dict[str, str]:
    found = {}
    for folder, _, names in os.walk(_ROOT):
        for n in names:
            if n.endswith(".sql"):
                found[n[:-4]] = os.path.join(folder, n)
    return found


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def _text(name: str) -> str:
    with open(_files()[name], encoding="utf-8") as f:
        return f.read()


def _requires(text: str) -> list[str]:
    m = _REQUIRES.search(text)
    return [r.strip() for r in m.group(1).split(",")] if m else []


def reference_sql(name: str) -> str:
    """The self-contained SQL of query `name`, its required relations as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _requires(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    main = _text(name)
    if not order:
        return main
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{main}\n)"
