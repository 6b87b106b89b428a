"""Fault injection helpers for testing that a job can be rerun after a failure."""

from itertools import count

import pytest

CRASH_MESSAGE = "made-up crash"


def crash_after(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, *failing_calls: int
) -> None:
    """Patch a function so that the given calls (numbered from 1) run to completion and then raise RuntimeError."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) in failing_calls:
            raise RuntimeError(CRASH_MESSAGE)
        return result

    monkeypatch.setattr(target, name, wrapper)
