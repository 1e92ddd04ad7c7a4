import os

import pytest

from gaugeworks.scratch import Workspace
from gaugeworks.session import build_session, local_tuning

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # The tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    with local_tuning(session):
        yield session


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture(scope="session")
def test_data():
    """Return the directory of recorded datasets, with one subdirectory per scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail("TEST_DATA_DIR is not set")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values, and unset them after the test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)
