import os
from pathlib import Path

import pytest

from rollwatch import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        # This zone is far from UTC and once skipped a whole day, so it exposes time zone bugs.
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, so joins shuffle as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
