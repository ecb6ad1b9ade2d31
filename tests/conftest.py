from __future__ import annotations

import os
from pathlib import Path

import pytest

from quietbid import ParquetTables, Warehouse, build_session
from quietbid.scaling.sizes import ROWS_PER_TASK, SMALL_INPUT_BYTES
from quietbid.sources.landing import LandingArea
from tests.hostile_market import EdgeCaseMarketGenerator, write_input_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Keep the working directory off the workers' sys.path to simulate executors without the package installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats every input as large and uses 16 rows per task, forcing all groups to split."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "0")
    session.conf.set(ROWS_PER_TASK, "16")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("hostile"), EdgeCaseMarketGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def tiny(spark, data_root) -> ParquetTables:
    return ParquetTables(spark, str(data_root / "sf0.001"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_dir(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, landing_dir) -> LandingArea:
    return LandingArea(spark, str(landing_dir))
