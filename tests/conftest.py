import os
from pathlib import Path

import pytest

from edgewarden import build_session
from edgewarden.plans.settings import scoped_settings
from tests.support.odd_tables import generate_edge_case_tables, write_parquet_tables
from tests.support.scale import NO_BROADCASTS, tiny_thresholds


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The optimising JIT and large memory pages only add overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("edgewarden tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark):
    with tiny_thresholds(), scoped_settings(spark, NO_BROADCASTS):
        yield
