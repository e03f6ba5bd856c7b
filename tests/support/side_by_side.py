"""Run a module's tests concurrently in the shared Spark session.

On small tables, query time is dominated by single-threaded planning. Marking a module
``side_by_side`` declares that its fixtures are safe to share. Each test still passes or fails
independently, and tests that change configuration or patch code run serially.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6
EXCLUSIVE_FIXTURES = {"capsys", "configured", "monkeypatch"}
FUTURES_STASH_KEY = pytest.StashKey[dict[pytest.Function, Future]]()


def run(test: pytest.Function) -> bool | None:
    """Report a concurrent test's outcome, or return ``None`` to let pytest run it serially."""
    if not _can_run_concurrently(test):
        return None
    module = test.parent
    if FUTURES_STASH_KEY not in module.stash:
        concurrent_tests = [
            item
            for item in test.session.items
            if item.parent is module and _can_run_concurrently(item)
        ]
        with ThreadPoolExecutor(MAX_WORKERS) as pool:
            module.stash[FUTURES_STASH_KEY] = {
                item: pool.submit(
                    item.function, **_resolve_arguments(item, test._request)
                )
                for item in concurrent_tests
            }
    module.stash[FUTURES_STASH_KEY][test].result()
    return True


def _can_run_concurrently(test: pytest.Function) -> bool:
    is_marked = test.get_closest_marker("side_by_side") is not None
    return is_marked and EXCLUSIVE_FIXTURES.isdisjoint(test.fixturenames)


def _resolve_arguments(test: pytest.Function, request: pytest.FixtureRequest) -> dict:
    parameters = test.callspec.params if hasattr(test, "callspec") else {}

    def resolve_argument(name: str):
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp("test")
        if name == "data_dir":
            return request.getfixturevalue(parameters[name])
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    return {
        name: resolve_argument(name)
        for name in inspect.signature(test.function).parameters
    }
