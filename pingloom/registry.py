"""Registry of the library's entry points and the reference SQL that its queries are tested against.

A *job* reads the given paths and writes under an output directory. A *query* takes a session
and a directory of the standard tables and returns a DataFrame.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import TypeVar

EntryPoint = TypeVar("EntryPoint", bound=Callable)

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_jobs: dict[str, Callable] = {}
_QUERY_REGISTRY: dict[str, Callable] = {}


def job(function: EntryPoint) -> EntryPoint:
    """Register ``run_<name>(spark, ...)`` as the CLI command ``<name>``."""
    _jobs[function.__name__.removeprefix("run_")] = function
    return function


def query(function: EntryPoint) -> EntryPoint:
    """Register ``<name>(spark, data_dir)`` as the CLI command ``query <name>``."""
    _QUERY_REGISTRY[function.__name__] = function
    return function


def get_jobs() -> dict[str, Callable]:
    """Return all registered jobs, keyed by name."""
    _import_modules()
    return dict(sorted(_jobs.items()))


def get_queries() -> dict[str, Callable]:
    """Return all registered queries, keyed by name."""
    _import_modules()
    return dict(sorted(_QUERY_REGISTRY.items()))


def get_sql_definition(name: str) -> str | None:
    """Return a query's reference SQL as one DuckDB statement, or None if it has no SQL equivalent.

    A ``.sql`` file declares its dependencies in a ``-- uses:`` line; they become common
    table expressions in the statement.
    """
    if name not in _load_sql_files():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        resolved_dep
        for dep in direct_deps
        for resolved_dep in _resolve_dependencies(dep)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.rglob("*.sql")
    }


@cache
def _import_modules() -> None:
    for package in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
