import os
from pathlib import Path

import pytest

from pitwall.plans.medallion import Lakehouse
from pitwall.session import local_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.settings import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        settings={
            # Retry each failed task once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory of small tables containing mostly edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request, spark):
    """Run a test with the default settings, then with settings that force the query plans for very large inputs."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large-data plans" else {}
    ):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, tmp_path / "lake")
