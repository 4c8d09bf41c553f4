"""Shared fixtures: a local Spark session and the test data directories."""

import inspect
import os
from configparser import ConfigParser
from functools import wraps
from pathlib import Path

import pytest

from forecourt.plans.catalog import get_named_queries
from forecourt.session import build_session
from forecourt.sources.warehouse import Warehouse
from tests.made_up import SyntheticMarket
from tests.support import write_tables


def with_column_check(query, expected_columns):
    @wraps(query)
    def wrapper(*args, **kwargs):
        result = query(*args, **kwargs)
        assert ", ".join(map(" ".join, result.dtypes)) == " ".join(
            expected_columns.split()
        )
        return result

    return wrapper


def pytest_configure():
    """Wrap the named queries so any test that runs one also checks its column names and types."""
    schemas = ConfigParser()
    schemas.read(Path(__file__).with_name("result_columns.ini"))
    queries = get_named_queries()
    for name, columns in schemas["columns"].items():
        setattr(
            inspect.getmodule(queries[name]),
            name,
            with_column_check(queries[name], columns),
        )


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="which folder in TEST_DATA_DIR the tests run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("made_up"), **SyntheticMarket(1).tables()
    )


@pytest.fixture(scope="module", params=["given", "made_up"])
def data_dir(request):
    if request.param == "made_up":
        return request.getfixturevalue("made_up_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
