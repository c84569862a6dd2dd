"""Spark session fixture that exercises the large-table code paths on small inputs."""

from __future__ import annotations

import pytest

from loipe.llm.steps import MAX_BROADCAST_ROWS
from loipe.llm.tiles import MAX_TILE_ROWS


@pytest.fixture
def cramped_spark(sliced_spark):
    """Return a session with broadcasting disabled and tiles limited to five rows per side."""
    sliced_spark.conf.set(MAX_BROADCAST_ROWS, "0")
    sliced_spark.conf.set(MAX_TILE_ROWS, "5")
    return sliced_spark
