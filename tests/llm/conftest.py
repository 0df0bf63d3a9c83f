import pytest

from tidelog.llm import lookups


@pytest.fixture
def salted_lookups(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small lookup tables to use the salted join meant for large tables with hot keys."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 2)
