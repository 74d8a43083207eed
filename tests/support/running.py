"""Helpers for running slow scenarios concurrently and injecting a crash at a given commit."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tallyhouse.sources.store import TableStore

_planned_crashes: dict[str, tuple[int, bool]] = {}


def run_cases_concurrently(scenario: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``scenario`` for each case and return the completed futures, keyed by case.

    Exceptions are stored in the futures, so each failure is reported by its own test.
    """
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(scenario, case) for case in cases}


def get_selected_test_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the selected tests that use the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [test.callspec.params for test in tests if test.path == request.path]


def publish_or_crash(store: TableStore, *arguments) -> None:
    """Wrap ``publish``, raising before or after it if a crash is planned for this commit."""
    commit, after_publishing = _planned_crashes.get(store.root, (None, False))
    should_crash = commit == store.version + 1
    if after_publishing or not should_crash:
        TableStore.publish(store, *arguments)
    if should_crash:
        raise OSError("cluster lost")


@contextmanager
def crash(
    store_dir: str, commit: int, after_publishing: bool = False
) -> Iterator[None]:
    """Inject a crash just before or after the given commit and assert that the block raises."""
    root = f"file:{store_dir}"
    _planned_crashes[root] = (commit, after_publishing)
    try:
        with pytest.raises(Exception, match="cluster lost"):
            yield
    finally:
        del _planned_crashes[root]
