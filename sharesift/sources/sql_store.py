"""A table store that keeps the four main tables in a SQL database, through which jobs exchange data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharesift.operators.frames import enforce_schema, nullify_non_finite
from sharesift.schemas import (
    SEQUENCE_COLUMNS,
    TABLE_SCHEMAS,
    HISTORY,
    SCREEN_HISTORY,
    STATEMENTS,
    UNIVERSE,
)
from sharesift.settings import DatabaseConfig
from sharesift.sources.jdbc import SqlTables
from sharesift.sources.store import TableStore, TableVersion

DATABASE_TABLES = (UNIVERSE, HISTORY, STATEMENTS, SCREEN_HISTORY)


class SqlStore(TableStore):
    """Stores ``DATABASE_TABLES`` in the database. Rejects, reports and all other tables remain file-based."""

    def __init__(
        self, spark: SparkSession, root: str, database: DatabaseConfig
    ) -> None:
        super().__init__(spark, root)
        self.tables = SqlTables(spark, database)

    def exists(self, table: str) -> bool:
        return (
            self.tables.exists(table)
            if table in DATABASE_TABLES
            else super().exists(table)
        )

    def has_run(self, table: str, run_id: str) -> bool:
        return (
            self.tables.has_run(table, run_id)
            if table in DATABASE_TABLES
            else super().has_run(table, run_id)
        )

    def last_count(self, table: str) -> int | None:
        return self.tables.greatest(table, SEQUENCE_COLUMNS[table])

    def live_versions(self, table: str) -> list[TableVersion]:
        return [] if table in DATABASE_TABLES else super().live_versions(table)

    def read(self, table: str, with_version: bool = False) -> DataFrame:
        if table not in DATABASE_TABLES:
            return super().read(table, with_version)
        return enforce_schema(self.tables.read(table), TABLE_SCHEMAS[table])

    def read_run(self, table: str, run_id: str) -> DataFrame:
        if table not in DATABASE_TABLES:
            return super().read_run(table, run_id)
        return enforce_schema(self.tables.read_run(table, run_id), TABLE_SCHEMAS[table])

    def replace(
        self, table: str, rows: DataFrame, run_id: str = "", **options: object
    ) -> DataFrame:
        if table not in DATABASE_TABLES:
            return super().replace(table, rows, run_id, **options)
        # Write and validate the rows as files first, so load retries do not recompute them.
        validated_df = super().replace(f"{table}_for_database", rows, run_id, **options)
        self.tables.replace(
            table,
            nullify_non_finite(enforce_schema(validated_df, TABLE_SCHEMAS[table])),
            run_id,
        )
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, run_id: str, **options: object
    ) -> DataFrame:
        if table not in DATABASE_TABLES:
            return super().append(table, rows, run_id, **options)
        self.tables.append(table, nullify_non_finite(rows), run_id)
        return self.read_run(table, run_id)
