"""Tests for the input reader and table store."""

from __future__ import annotations

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sharesift.operators.frames import SchemaError
from sharesift.operators.frames import create_small_df
from sharesift.schemas import UNIVERSE
from sharesift.sources.inputs import InputReader
from sharesift.sources.store import EmptyOverwriteError, TableStore
from tests.builders import add_input_file

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "my store"))


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame whose write fails after some tasks have succeeded."""
    fail_on_last_row = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("x")
    )
    return spark.range(8).withColumn("id", fail_on_last_row)


def test_replace_is_atomic(spark, store):
    def failing_check(written_df):
        raise ValueError(written_df.count())

    store.replace("t", spark.range(2))
    with pytest.raises(EmptyOverwriteError):
        store.replace("t", spark.range(0))
    with pytest.raises(SPARK_ERRORS):
        store.replace("t", make_failing_df(spark))
    with pytest.raises(ValueError, match="5"):
        store.replace("t", spark.range(5), check=failing_check)
    assert collect_ids(store.read("t")) == [0, 1]
    store.replace(
        "t", store.read("t").select((F.col("id") + 1).cast("string").alias("id"))
    )
    assert (
        collect_ids(store.read("t"))
        == collect_ids(spark.read.parquet(*store.live_folders("t")))
        == ["1", "2"]
    )


def test_append_is_idempotent_per_run_id(spark, store):
    run_id = "2025-03-03T09:00/a b"
    with pytest.raises(SPARK_ERRORS):
        store.append("t", make_failing_df(spark), run_id)
    assert not store.exists("t")
    store.append("t", spark.range(2), run_id)
    assert collect_ids(store.append("t", spark.range(9), run_id)) == [0, 1]
    store.append("t", spark.range(5, 6), "second")
    store.append("t", spark.range(6, 7), "second", rewrite=True)
    assert collect_ids(store.read("t")) == [0, 1, 6]


def test_append_after_partitioned_replace(spark, store):
    df = (
        spark.range(4)
        .withColumn("half", F.col("id") < 2)
        .withColumn("tail", F.lit("x"))
    )
    store.append("t", df, "first")
    store.replace("t", store.read("t"), split_by=["half"])
    store.append("t", df, "first")
    store.append("t", df.limit(1), "second")
    assert store.read("t").dtypes == df.dtypes
    assert collect_ids(store.read("t")) == [0, 0, 1, 2, 3]


def test_append_rejects_extra_columns(spark, store):
    store.append("t", spark.range(1), "first")
    with pytest.raises(SchemaError, match="extra"):
        store.append("t", spark.range(1).withColumn("extra", F.lit(1)), "second")


def test_truncated_latest_version_pointer_causes_no_data_loss(spark, store):
    store.append("t", spark.range(1), "first")
    store.files.write_text(f"{store.root}/t/_latest", "")
    store.append("t", spark.range(1, 2), "second")
    assert collect_ids(store.read("t")) == [0, 1]


def test_writes_are_validated_against_schema(spark, store):
    with pytest.raises(SchemaError):
        store.replace(UNIVERSE, spark.range(1))
    store.append("t", spark.range(1), "first")
    with pytest.raises(SchemaError):
        store.append("t", create_small_df(spark, "id string", [("1",)]), "second")
    with pytest.raises(FileNotFoundError):
        store.read(UNIVERSE)


def test_read_checked_requires_all_declared_columns(spark, tmp_path):
    add_input_file(tmp_path, UNIVERSE, pa.table({"ticker": ["A"], "name": ["a"]}))
    with pytest.raises(SchemaError, match="index_name"):
        InputReader(spark, str(tmp_path)).read_checked(UNIVERSE)
