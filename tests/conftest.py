from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from queuelight.operators.skew import MAX_GROUP_ROWS_KEY
from queuelight.session import build_session
from tests.rough import write_dirty_copy
from tests.support import configured, get_sample_dir

# Jobs on small tables finish before the C2 JIT compiler or a large young generation would pay off.
TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn1g -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "queuelight tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the maximum group size so that small tables exercise the skew-handling code paths."""
    with configured(spark, {MAX_GROUP_ROWS_KEY: 5}):
        yield


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(get_sample_dir("sf0.01"), tmp_path_factory.mktemp("rough"))
