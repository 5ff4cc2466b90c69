import os
from pathlib import Path

import pytest

from formlens import Inputs
from formlens.session import build_session
from formlens.sources.catalog import Catalog
from tests.support import make_messy_responses, read_sample_table, override_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> str:
    """Path to the smallest sample dataset (scale factor 0.001)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger() -> str:
    """Path to the 10x sample dataset (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def largest() -> str:
    """Path to the 100x sample dataset (scale factor 0.1)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def catalog(spark, data) -> Catalog:
    return Catalog(spark, data)


@pytest.fixture(scope="session")
def messy(data, tmp_path_factory) -> Inputs:
    """The sample tables with synthetic responses that contain many edge cases."""
    feed = make_messy_responses(120, seed=3)
    return override_tables(
        data,
        tmp_path_factory.mktemp("messy"),
        responses=make_messy_responses(400, seed=1),
        test_responses=make_messy_responses(120, seed=2),
        new_responses=feed + feed[:20] + [feed[0]] * 60,
    )


@pytest.fixture(scope="session")
def options(data) -> list[str]:
    return (
        read_sample_table(data, "task_options")
        .sort_by("option_no")["match_text"]
        .to_pylist()
    )
