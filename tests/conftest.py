import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks once and uses a time zone far from the data's UTC."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_SCALES", "sf0.01").split(",")
)
def data(request) -> DataFolder:
    """Provide the tables for each scale factor in TEST_SCALES, a list of subdirectories of TEST_DATA_DIR."""
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
