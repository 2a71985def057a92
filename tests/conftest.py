import pytest

from daybook import Lake
from daybook.operators import joins
from daybook.runtime import session_settings
from daybook.session import build_session
from tests.helpers import data_dir
from tests.odd_rows import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local SparkSession with a time zone far from UTC to catch time zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's slower, optimizing C2 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("daybook tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture(scope="session")
def archive_dir(tmp_path_factory):
    """Copy the smallest archive and add edge-case rows to every table."""
    return copy_with_edge_cases(data_dir("sf0.001"), tmp_path_factory.mktemp("archive"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small inputs: no broadcast joins, multiple partitions and salted keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
