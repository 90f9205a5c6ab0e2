"""Read and write SQL tables through Spark's JDBC source. The caller supplies any credentials.

Spark commits each task independently, so a failed job leaves a partial write and a retried task
can insert duplicates. Rows are therefore written to a staging table first. Once the row count is
validated, a single transaction moves them to the target table and records the load in a commit log,
so a restarted run can detect what it has already written.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.operators.frames import quoted, reject_extra_columns
from sharesift.schemas import STATEMENTS
from sharesift.settings import DatabaseConfig
from sharesift.sources.store import EmptyOverwriteError

# Synthetic partition column for parallel reads, uniformly distributed over [0, NUM_SHARDS).
SHARD_COLUMN = "scan_shard"
NUM_SHARDS = 1024
# Metadata column that links each row to its commit log entry.
LOAD_ID_COLUMN = "load_id"
COMMIT_LOG_TABLE = "finished_loads"
COMMIT_LOG_COLUMNS = f"{LOAD_ID_COLUMN} BIGINT NOT NULL PRIMARY KEY, table_name VARCHAR(200), run_id VARCHAR(2000)"
STAGING_ATTEMPTS = 3
# Rename syntax for dialects that do not use ALTER TABLE.
RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}
# SQLSTATE prefixes for an unknown table: standard SQL and SQL Server, respectively.
UNKNOWN_TABLE_SQLSTATES = ("42", "S0002")


@dataclass(frozen=True)
class SqlTables:
    """Overwrites, appends to and reads tables using at most ``database.connections`` connections."""

    spark: SparkSession
    database: DatabaseConfig

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the database."""
        with self._connection() as connection:
            try:
                return connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    UNKNOWN_TABLE_SQLSTATES
                ):
                    return False
                raise

    def has_run(self, table: str, run_id: str) -> bool:
        """Return whether the run has committed a write to the table."""
        query = f"SELECT COUNT(*) FROM {COMMIT_LOG_TABLE} WHERE {LOAD_ID_COLUMN} = {_compute_load_id(table, run_id)}"
        return self.exists(COMMIT_LOG_TABLE) and self._integer(query) > 0

    def greatest(self, table: str, column: str) -> int | None:
        """Return the maximum of an integer column, computed in the database."""
        query = f"SELECT MAX({self._quoted(column)}) FROM {table}"
        return self._integer(query) if self.exists(table) else None

    def read(self, table: str) -> DataFrame:
        """Read the full table, in parallel if this class wrote it or it is in ``database.split_columns``."""
        return self._scan(table).drop(SHARD_COLUMN, LOAD_ID_COLUMN)

    def read_run(self, table: str, run_id: str) -> DataFrame:
        """Read the rows written by the given run."""
        return (
            self._scan(table)
            .where(F.col(LOAD_ID_COLUMN) == _compute_load_id(table, run_id))
            .drop(SHARD_COLUMN, LOAD_ID_COLUMN)
        )

    def replace(self, table: str, rows: DataFrame, run_id: str = "") -> None:
        """Overwrite the table, rejecting empty input. If the schema changed, swap in the staging table."""
        if rows.isEmpty():
            raise EmptyOverwriteError(f"refusing to replace {table} with no rows")
        with self._staged(table, rows, run_id) as staging_table:
            if not self.exists(table):
                statements = [self._renaming(staging_table, table)]
            elif self._load(table).dtypes == self._load(staging_table).dtypes:
                statements = [
                    f"DELETE FROM {table}",
                    f"INSERT INTO {table} SELECT * FROM {staging_table}",
                ]
            else:
                old_table = f"{staging_table}_old"
                swap_statements = [
                    self._renaming(table, old_table),
                    self._renaming(staging_table, table),
                ]
                statements = [*swap_statements, f"DROP TABLE {old_table}"]
            delete_log_sql = f"DELETE FROM {COMMIT_LOG_TABLE} WHERE {LOAD_ID_COLUMN} = {_compute_load_id(table, run_id)}"
            self._commit(table, run_id, *statements, delete_log_sql)

    def append(self, table: str, rows: DataFrame, run_id: str | None = None) -> None:
        """Append rows atomically, creating the table if needed. Idempotent per ``run_id``.

        Input with columns not in the table is rejected. Columns missing from the input are set to null.
        """
        run_id = run_id or uuid.uuid4().hex
        if self.has_run(table, run_id):
            return
        target_cols = self._load(table).columns if self.exists(table) else []
        with self._staged(
            table, reject_extra_columns(rows, target_cols or rows.columns), run_id
        ) as staging_table:
            column_list = ", ".join(
                self._quoted(name)
                for name in [*rows.columns, SHARD_COLUMN, LOAD_ID_COLUMN]
                if name in target_cols
            )
            insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            self._commit(
                table,
                run_id,
                insert_sql if target_cols else self._renaming(staging_table, table),
            )

    @contextmanager
    def _staged(self, table: str, rows: DataFrame, run_id: str) -> Iterator[str]:
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        expected_count = rows.count()
        batch_size = (
            self.database.statement_batch_size
            if table.endswith(STATEMENTS)
            else self.database.batch_size
        )
        load_id = F.lit(_compute_load_id(table, run_id)).cast("bigint")
        metadata_cols = {
            SHARD_COLUMN: F.pmod(F.hash("*"), F.lit(NUM_SHARDS)),
            LOAD_ID_COLUMN: load_id,
        }
        # Force columns to be nullable: Spark could otherwise declare them NOT NULL, and later loads may have nulls.
        nullable_cols = {
            name: F.when(F.isnotnull(quoted(name)), F.col(quoted(name)))
            for name in rows.columns
        }
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._write(
                    staging_table,
                    rows.withColumns(nullable_cols | metadata_cols),
                    batch_size,
                )
                if (
                    self._integer(f"SELECT COUNT(*) FROM {staging_table}")
                    == expected_count
                ):
                    yield staging_table
                    return
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows for {table}"
            )
        finally:
            if self.exists(staging_table):
                self._transaction(f"DROP TABLE {staging_table}")

    def _scan(self, table: str) -> DataFrame:
        if column := self.database.split_columns.get(table):
            bound_queries = (
                f"SELECT {agg}({self._quoted(column)}) FROM {table}"
                for agg in ("MIN", "MAX")
            )
            lower_bound, upper_bound = (
                self._integer(query) or 0 for query in bound_queries
            )
            return self._load(
                table,
                partitionColumn=column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
            )
        unpartitioned_df = self._load(table)
        if SHARD_COLUMN in unpartitioned_df.columns:
            return self._load(
                table, partitionColumn=SHARD_COLUMN, lowerBound=0, upperBound=NUM_SHARDS
            )
        return unpartitioned_df

    def _load(self, table: str, **partition_options: str | int) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", **self._options(table), **partition_options
        )

    def _write(self, table: str, rows: DataFrame, batch_size: int) -> None:
        rows.write.save(
            format="jdbc",
            mode="overwrite",
            **{**self._options(table), "batchsize": batch_size},
        )

    def _integer(self, query: str) -> int | None:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            value = result.getLong(1)
            return None if result.wasNull() else value

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.database.url).quoteIdentifier(column)

    def _renaming(self, old: str, new: str) -> str:
        return RENAME_SQL_BY_DIALECT.get(
            self.database.url.split(":")[1], "ALTER TABLE {} RENAME TO {}"
        ).format(old, new)

    def _commit(self, table: str, run_id: str, *statements: str) -> None:
        if not self.exists(COMMIT_LOG_TABLE):
            self._transaction(f"CREATE TABLE {COMMIT_LOG_TABLE} ({COMMIT_LOG_COLUMNS})")
        log_entry = (
            f"{_compute_load_id(table, run_id)}, '{quote(table)}', '{quote(run_id)}'"
        )
        self._transaction(
            *statements, f"INSERT INTO {COMMIT_LOG_TABLE} VALUES ({log_entry})"
        )

    def _transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def _connection(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.options.items():
            properties.setProperty(name, str(value))
        return closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        )

    def _options(self, table: str) -> dict:
        return {
            "preferTimestampNTZ": True,
            # Derby stores Spark strings as CLOBs, which do not support comparisons.
            "pushDownPredicate": not self.database.url.startswith("jdbc:derby:"),
            **self.database.options,
            "url": self.database.url,
            "dbtable": table,
            "numPartitions": self.database.connections,
        }


def _compute_load_id(table: str, run_id: str) -> int:
    return int.from_bytes(
        hashlib.sha256(f"{table} {run_id}".encode()).digest()[:8], signed=True
    )
