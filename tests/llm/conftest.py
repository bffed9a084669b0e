import pytest

from isopleth.llm import frames


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force large-corpus query plans on small inputs by disabling lookup broadcasts and salting frequent keys."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 3)
