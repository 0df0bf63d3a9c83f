"""Fault injection for testing mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def failing_once(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise inside the block, and assert that the error propagates."""
    with (
        patch.object(owner, method, side_effect=OSError("made-up outage")),
        pytest.raises(Exception, match="made-up outage"),
    ):
        yield
