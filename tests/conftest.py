"""Spark session and data directory fixtures shared by all tests."""

import os
from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import SparkSession

from starhouse.session import build_session
from tests.awkward_tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional-hour UTC offset to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory) -> Callable[[str], str]:
    """Return a path lookup for 'awkward', 'unloadable', 'empty', or a scale such as 'sf0.01'."""
    datasets = {
        "awkward": generate_edge_case_rows(seed=1, loadable=True),
        "unloadable": generate_edge_case_rows(seed=2, loadable=False),
        "empty": {},
    }

    @cache
    def get_data_dir(name: str) -> str:
        if name in datasets:
            return write_tables(tmp_path_factory.mktemp(name), **datasets[name])
        return f"{os.environ['TEST_DATA_DIR']}/{name}"

    return get_data_dir
