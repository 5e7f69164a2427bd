"""Run the checks of many queries side by side in one session: on small tables they mostly wait for planning."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_for_selected_queries(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """The outcome of ``check(name)`` for each ``name`` that a selected test of the module is run with."""
    cases = (
        item.callspec
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check, name)
            for name in dict.fromkeys(case.params["name"] for case in cases)
        }
