"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loipe.scratch import CHECKPOINT_DIR
from loipe.session import MAX_GROUP_ROWS, build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def sliced_spark(spark):
    """Return a session with a 12-row skew threshold and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "sliced_spark"])
def any_spark(request):
    """Run a test with both the default plan and the plan for skewed groups."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scales."""
    return Path(os.environ["TEST_DATA_DIR"])
