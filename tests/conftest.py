"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.limits import lowered_size_limits
from tests.untidy import write_dirty_snapshot
from wickline.session import CHECKPOINT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with DST, since results must not depend on the session time zone."""
    session = build_session(4, {"spark.sql.session.timeZone": "America/New_York"})
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return write_dirty_snapshot(tmp_path_factory.mktemp("untidy"), seed=1)


@pytest.fixture
def everything_is_hot(spark) -> Iterator[None]:
    with lowered_size_limits(spark):
        yield


@pytest.fixture(params=["data_dir", "untidy_dir"])
def any_snapshot(request) -> str:
    return request.getfixturevalue(request.param)
