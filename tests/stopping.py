"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject a crash before a `method` call whose arguments satisfy `when`; assert it is raised."""
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, wrapper)
        # Match on the message because a streaming query wraps the exception in its own type.
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
