import os

import pytest

from lakestage.lake import Lake
from lakestage.session import build_session
from lakestage.workspace import CHECKPOINT_SETTING
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Use four cores and retry each failed task once.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            # Thousands of small queries share one JVM, so raise its memory and limit UI history.
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_lake(spark, tmp_path_factory):
    """Return a lake factory that can optionally seed staging from a directory of tables."""

    def create_lake(seed=None):
        root = tmp_path_factory.mktemp("lake") / "a lake é"
        return Lake.at(spark, root / "zones", root / "tables", seed)

    return create_lake


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hadoop_only_shared_folder(spark, configure, tmp_path_factory):
    """Mount the checkpoint directory on viewfs (unsupported by Arrow) and yield its local path."""
    local_dir = tmp_path_factory.mktemp("mounted")
    mount_key = f"fs.viewfs.mounttable.{local_dir.name}.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, local_dir.as_uri())
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    original_checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    spark.conf.set(CHECKPOINT_SETTING, f"viewfs://{local_dir.name}/shared")
    yield local_dir
    spark.conf.set(CHECKPOINT_SETTING, original_checkpoint_dir)


@pytest.fixture
def eager_skew_splitting(configure):
    """Disable broadcast joins and lower AQE thresholds so small joins trigger skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )
