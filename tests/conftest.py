import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tests.support import settings, write_tables
from tillsight.runtime.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # The test tables are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone far from UTC with daylight saving to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        # Allow extra stage retries: one test injects shuffle output loss far more often than a real cluster sees it.
        "spark.stage.maxConsecutiveAttempts": "40",
    }
    session = build_session(local_cores=os.cpu_count(), settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample data at several scale factors, or skip the test if it is not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **shops.make_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def all_shops(
    request: pytest.FixtureRequest,
    awkward: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> list[str]:
    """Return the dataset paths every query is tested on: sample (if available), edge-case, single-buyer and empty."""
    single_buyer_dir = write_tables(
        tmp_path_factory.mktemp("single-buyer"), **shops.make_single_buyer_dataset()
    )
    sample_dirs = (
        [request.getfixturevalue("sample")] if "TEST_DATA_DIR" in os.environ else []
    )
    return [
        *sample_dirs,
        awkward,
        single_buyer_dir,
        write_tables(tmp_path_factory.mktemp("empty")),
    ]


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch: pytest.MonkeyPatch) -> None:
    """Unset the database environment variables so tests cannot connect to a developer's database."""
    for name in ("DB_URL", "DB_DATABASE", "DB_USERNAME", "DB_PASSWORD"):
        monkeypatch.delenv(name, raising=False)
