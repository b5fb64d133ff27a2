from __future__ import annotations

import pytest

from tests.awkward_tables import EdgeCaseTables
from tidemill.plans.sizing import MIN_SLICE_ROWS
from tidemill.session import build_session, using_settings

# The test tables are small, so fast JIT compilation matters more than peak throughput.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that keys with only a few rows are treated as hot keys."""
    with using_settings(spark, {MIN_SLICE_ROWS: 2}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write the edge-case tables and return their directory."""
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))
