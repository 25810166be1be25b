"""Reference SQL of the jobs whose result can be stated in plain SQL.

Each ``<job>.sql`` file states what the job of that name returns, over the
input tables as views; it may use other jobs' results by their names.  The
statements are written for DuckDB and serve as an independent check of the
Spark plans.  ``reference_sql`` inlines the jobs a statement uses as common
table expressions, giving one self-contained query.
"""

from __future__ import annotations

import functools
import re
from importlib import resources


@functools.cache
def available() -> tuple[str, ...]:
    files = resources.files(__name__)
    return tuple(sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql")))


@functools.cache
def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(name: str) -> list[str]:
    body = "\n".join(line for line in _text(name).splitlines() if not line.lstrip().startswith("--"))
    return [other for other in available() if other != name and re.search(rf"\b{other}\b", body)]


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        _order(dep, seen)
        if dep not in seen:
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained reference query of job ``name``."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"
