"""Fault injection helpers for crashing a job at a chosen step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends ``BaseException`` so that retry handlers do not catch it."""


@contextmanager
def stopped_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``owner.step`` to raise ``SimulatedCrash`` and assert that the block exits with that exception."""
    with patch.object(owner, step, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield
