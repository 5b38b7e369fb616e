"""Fault injection: simulate a crash or a concurrent write at commit time, after a job has written its files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

from leanseason.schemas import Table
from leanseason.storage.store import Store, Transaction


class Stopped(RuntimeError):
    pass


@contextmanager
def stopping_at_commit(
    is_due: Callable[[Transaction], bool], after_it: bool = False
) -> Iterator[None]:
    """Within the block, raise :class:`Stopped` before each commit matching ``is_due``, or after if ``after_it``."""
    original_commit = Store.commit

    def commit(store: Store, transaction: Transaction) -> None:
        should_fail = is_due(transaction)
        if after_it or not should_fail:
            original_commit(store, transaction)
        if should_fail:
            raise Stopped("stopped by the test")

    with mock.patch.object(Store, "commit", commit):
        yield


def writes(table: Table) -> Callable[[Transaction], bool]:
    return lambda transaction: table.name in transaction.new_folders


def overtaken_once(
    rival: Callable[[], object], is_due: Callable[[Transaction], bool] = lambda _: True
) -> AbstractContextManager:
    """Within the block, run the concurrent writer ``rival`` just before the first commit matching ``is_due``."""
    original_commit = Store.commit
    pending_writers = [rival]

    def commit(store: Store, transaction: Transaction) -> None:
        if pending_writers and is_due(transaction):
            pending_writers.pop()()
        original_commit(store, transaction)

    return mock.patch.object(Store, "commit", commit)
