"""Fault injection helpers that fail a job at a chosen step."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_after(owner, name, call=1):
    """Inject a failure after the `call`-th call to `owner.name` completes, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


@contextmanager
def stopped_before(owner, name):
    """Inject a failure in place of the first call to `owner.name`, and assert that the block raises it."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, lambda *args, **kwargs: None)
        with stopped_after(owner, name):
            yield
