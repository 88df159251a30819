import random

import pytest
from hypothesis import HealthCheck, settings

from orbitherm.llm import joins

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Disable broadcasting so that every lookup uses the shuffle join meant for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
