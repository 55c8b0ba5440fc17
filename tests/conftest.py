import os
from pathlib import Path

import pytest

from reelmart.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def cluster_settings():
    """Disable AQE partition coalescing and auto broadcast joins so small tables span many tasks."""
    return {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def like_a_cluster(configure, cluster_settings):
    configure(cluster_settings)


@pytest.fixture
def full_paths_in_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
