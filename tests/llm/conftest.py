import pytest

from fraudlens.llm import components, copies
from fraudlens.operators import lookups, ordering
from fraudlens.session import default_settings


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-table query plans on small inputs: salted keys, many range partitions and no broadcast joins."""
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(copies, "COPIES_PER_SHARE", 2)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 1)
    with default_settings(spark, {}, overrides={lookups.BROADCAST_SETTING: "-1"}):
        yield


@pytest.fixture(params=["small table", "large table"])
def either_scale(request):
    if request.param == "large table":
        request.getfixturevalue("at_scale")
