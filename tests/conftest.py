import os
from pathlib import Path

import pytest

from tallyframe.runtime import SMALL_TABLE_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, all too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request, configure):
    """Run a test twice: with defaults, and with every table treated as too large to broadcast or sort in one task."""
    if request.param == "large":
        configure(SMALL_TABLE_SETTING, "-1")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param
