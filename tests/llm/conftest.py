"""Spark settings that make small test tables use the same execution paths as large ones."""

import os
from pathlib import Path

import pytest

NO_OPTIMISATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture
def no_shortcuts(spark):
    for name, value in NO_OPTIMISATION_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in NO_OPTIMISATION_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def corpus_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))
