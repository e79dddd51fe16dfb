"""Fault injection helpers that interrupt a job after it writes its rows but before it commits them."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from doorpulse.sources.warehouse import Warehouse


class SimulatedInterrupt(BaseException):
    """An injected failure that, like KeyboardInterrupt, bypasses the jobs' exception handlers."""


@contextmanager
def stopped_before_publishing(
    table: str, error: type[BaseException] = SimulatedInterrupt, surfaces_as=None
):
    original_commit = Warehouse._commit

    def commit_or_raise(self, name, version):
        if name == table:
            raise error("stopped by the test")
        original_commit(self, name, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        surfaces_as or error, match="stopped by the test"
    ):
        patch.setattr(Warehouse, "_commit", commit_or_raise)
        yield
