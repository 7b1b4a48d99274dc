import math
import sys

import pytest

from quayside import build_session
from quayside.operators import execution

pytest.register_assert_rewrite("tests.support")

# Test tables are small, so run time is dominated by compilation and Hadoop's per-file subprocesses.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def data(tmp_path):
    """Return a temporary directory path for input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    """Return a temporary directory path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=[math.inf, 0], ids=["ordinary", "crowded"])
def either_kind_of_key(request, monkeypatch):
    """Run a test twice: with no keys treated as skewed, then with all keys treated as skewed."""
    monkeypatch.setattr(execution, "CROWDED_SHARE", request.param)
