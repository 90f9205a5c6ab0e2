"""Read-only input tables, each stored as a ``<table>.parquet`` file or directory under a shared root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sharesift import schemas
from sharesift.operators.frames import enforce_schema
from sharesift.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class InputReader:
    """Reads the input tables with their declared schemas, in batch or streaming mode."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the input directory."""
        return bool(HadoopFileSystem(self.spark, self.folder).glob(self.path(table)))

    def read(self, table: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
            self.path(table)
        )

    def read_checked(self, table: str) -> DataFrame:
        """Like ``read``, but raise if a declared column is missing instead of filling it with nulls."""
        return enforce_schema(
            self.spark.read.parquet(self.path(table)), schemas.TABLE_SCHEMAS[table]
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        # The file stream source rejects a single file path but accepts a glob that matches one file.
        return create_file_stream_reader(self.spark, table, files_per_batch).parquet(
            f"{self.folder}/{{{table}.parquet}}"
        )


def create_file_stream_reader(
    spark: SparkSession, table: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that uses the table's declared schema and accepts files of any age."""
    # The default maxFileAge skips files more than a week older than the latest file seen.
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
