"""Strict parsing of numbers, counts and dates from page text.

A plain cast is too lenient for scraped text: it accepts ``3d``, ``1e3`` and ``nan`` as doubles.
Each parser validates the entire string first and returns null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)(?:\.[0-9]+)?\z"
COUNT_PATTERN = r"\A[0-9]{1,9}\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"
DATE_PATTERN = r"\A[0-9]{2} [A-Za-z]{3} (?!0000)[0-9]{4}\z"
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Placeholders for missing values; the first alternative matches the empty string.
MISSING_VALUE_PATTERN = r"\A(?:|N/A|n/a|NA|#N/A|NaN|nan|NULL|null)\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional sign and thousands separators."""
    return text.rlike(NUMBER_PATTERN)


def remove_commas(text: Column) -> Column:
    """Remove all commas from the text."""
    return F.replace(text, F.lit(","))


def to_number(text: Column) -> Column:
    """Parse a number such as ``-1,234.5`` as a double."""
    return F.when(is_number(text), remove_commas(text).try_cast("double"))


def to_count(text: Column) -> Column:
    """Parse a string of one to nine digits as a bigint."""
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("bigint"))


def to_year(text: Column) -> Column:
    """Parse a four-digit year as an int."""
    return F.when(text.rlike(YEAR_PATTERN), text.try_cast("int"))


def to_day(text: Column) -> Column:
    """Parse a valid date such as ``07 Mar 2024``, regardless of the session's time parser policy."""
    month = F.find_in_set(text.substr(4, 3), F.lit(",".join(MONTHS)))
    iso_date = F.concat_ws(
        "-", text.substr(8, 4), month.cast("string"), text.substr(1, 2)
    )
    return F.when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def present(text: Column) -> Column:
    """Replace empty strings and placeholders such as ``n/a`` with null. A single dash is preserved."""
    return F.when(~text.rlike(MISSING_VALUE_PATTERN), text)


def clean_cell(text: Column) -> Column:
    """Apply ``present`` and strip thousands separators from numbers. Other text keeps its commas."""
    return F.when(is_number(text), remove_commas(text)).otherwise(present(text))


def label_key(text: Column) -> Column:
    """Normalize a label for matching by removing spaces. Cell whitespace is already collapsed to single spaces."""
    return F.replace(text, F.lit(" "))


def key_of(label: str) -> str:
    """Normalize a Python string label to match the output of ``label_key``."""
    return "".join(label.split())


def words(text: Column) -> Column:
    """Tokenize text into lowercase words of at least two letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), 0)
