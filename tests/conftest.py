"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sharesift.operators.joins import BROADCAST_BYTES_KEY
from sharesift.operators.slicing import ROWS_PER_SLICE_CONF
from tests.messy_market import write_messy_market


def data_folder(scale):
    """Return the sample data directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the small sample dataset (about 40 companies)."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to the medium sample dataset (about 400 companies)."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write a synthetic dataset of about 70 companies with a wide range of data quality issues."""
    return write_messy_market(tmp_path_factory.mktemp("messy"))


@pytest.fixture(params=["medium_dir", "messy_dir"])
def any_dir(request):
    """Parametrize a test over the medium sample dataset and the messy dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def sliced(configure):
    """Lower the slice size so that small inputs exercise the code path for large datasets."""
    configure(ROWS_PER_SLICE_CONF, 4)


@pytest.fixture(params=["one slice", "many slices", "many slices, nothing small"])
def any_size(request, configure):
    """Parametrize a test over the size-dependent slicing and broadcast code paths."""
    if "many" in request.param:
        configure(ROWS_PER_SLICE_CONF, 4)
    if "nothing small" in request.param:
        configure(BROADCAST_BYTES_KEY, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
