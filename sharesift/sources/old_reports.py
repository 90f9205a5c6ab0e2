"""Legacy screen reports: one tab-separated file with 76 fields per run.

Each file is loaded as one row, and its ``content`` is parsed with Spark regex functions. Spark's CSV reader
would trim values, infer line endings and fail on quotes left by spreadsheets and manual edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift import schemas
from sharesift.functions.arrays import literal_array
from sharesift.functions.clock import from_epoch_nanos
from sharesift.functions.text import NUMBER_PATTERN, remove_commas

FIELD_POSITIONS = {
    name: position for position, name in enumerate(schemas.REPORT_FIELDS)
}
HEADER = "\t".join(schemas.REPORT_FIELDS.values())
TEXT_FIELDS = (
    "ticker",
    "name",
    "stamp_ns",
    *schemas.TEXT_DETAILS,
    "reporting_date",
    "consensus",
)

# A quoted section ends at its closing quote or EOF. The rest of the field is treated as literal text.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^\t\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:\t{FIELD_PATTERN})*+)(?:\r?\n|\z)"
REPORT_NUMBER_PATTERN = NUMBER_PATTERN.removesuffix(r"\z") + r"(?:[eE][+-]?[0-9]+)?\z"


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``*.txt`` and ``*.tsv`` files, using each file's path as ``file_id``."""
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{txt,tsv}"
    )
    return files_df.select(
        F.col("path").alias("file_id"), F.col("content").cast("string")
    )


def parse_reports(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``header``, ``records``, ``report_sha256`` and a rejection ``reason``, if any.

    Accepts either the legacy headers or the column names written by ``publish_screen``. The hash covers
    the parsed fields, so it is unchanged if a report is re-saved with different line endings or quoting.
    """
    text = F.regexp_replace("content", r"\A\ufeff", "")
    lines = F.transform(
        F.array_remove(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), ""),
        _split_fields,
    )
    parsed_df = files_df.select("file_id", lines.alias("lines")).select(
        "file_id",
        F.get("lines", 0).alias("header"),
        F.slice("lines", 2, F.array_size("lines")).alias("records"),
    )
    known_headers = [
        [label or None for label in schemas.REPORT_FIELDS.values()],
        list(FIELD_POSITIONS),
    ]
    has_valid_header = F.array_contains(
        literal_array(known_headers, "array<array<string>>"), F.col("header")
    )
    tickers = F.transform("records", lambda record: get_field(record, "ticker"))
    reason = (
        F.when(F.isnull("records"), "unreadable")
        .when(~has_valid_header.eqNullSafe(True), "wrong_header")
        .when(F.size("records") == 0, "no_records")
        .when(
            F.exists("records", lambda record: F.size(record) != len(FIELD_POSITIONS)),
            "wrong_field_count",
        )
        .when(
            F.exists(tickers, F.isnull)
            | F.exists(F.transform("records", _parse_timestamp_ns), F.isnull),
            "bad_value",
        )
        .when(F.size(F.array_distinct(tickers)) < F.size("records"), "repeated_ticker")
    )
    fields = F.transform(
        F.flatten("records"), lambda text: F.replace(text, F.lit("\r"))
    )
    return parsed_df.withColumns(
        {"report_sha256": F.sha2(F.to_json(fields), 256), "reason": reason}
    )


def get_field(record: Column, name: str) -> Column:
    """Return the record's string value for the given column name."""
    return F.get(record, FIELD_POSITIONS[name])


def parse_report_number(text: Column) -> Column:
    """Parse a number with an optional exponent as a double; return null if invalid or non-finite."""
    value = remove_commas(text).try_cast("double")
    return F.when(
        text.rlike(REPORT_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def to_history_columns(record: Column) -> list[Column]:
    """Convert a record to typed columns matching the screen history schema."""
    parsers = {
        schemas.TEXT: lambda name: get_field(record, name),
        schemas.DOUBLE: lambda name: parse_report_number(get_field(record, name)),
        schemas.TIMESTAMP: lambda name: from_epoch_nanos(_parse_timestamp_ns(record)),
    }
    schema = schemas.TABLE_SCHEMAS[schemas.SCREEN_HISTORY]
    return [parsers[field.dataType](field.name).alias(field.name) for field in schema]


def format_record() -> Column:
    """Serialize a row's report columns as a tab-separated record."""

    def quote_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'["\t\r\n]'), quoted).otherwise(text)

    fields = F.array(*(F.col(name).cast("string") for name in FIELD_POSITIONS))
    return F.array_join(F.transform(fields, quote_field), "\t", null_replacement="")


def _split_fields(record: Column) -> Column:
    def unquote_field(text: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(text, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
        return (
            F.when(text.isin("", '"', '""'), None)
            .when(text.startswith('"'), unescaped)
            .otherwise(text)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\t({FIELD_PATTERN})"), 1
    )
    return F.transform(raw_fields, unquote_field)


def _parse_timestamp_ns(record: Column) -> Column:
    text = get_field(record, "stamp_ns")
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
