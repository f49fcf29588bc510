import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tidydesk.operators.ordering import HOT_GROUP_SETTING
from tidydesk.session import build_session
from tidydesk.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/Toronto",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(samples, tmp_path_factory) -> str:
    return write_edge_case_dataset(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_hot_groups(spark):
    """Lower the skew threshold so that groups of 100 rows count as too large for a single task."""
    spark.conf.set(HOT_GROUP_SETTING, "100")
    yield
    spark.conf.unset(HOT_GROUP_SETTING)
