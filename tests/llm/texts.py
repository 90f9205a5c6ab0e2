"""Synthetic text and DataFrames, plus brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.operators.frames import create_small_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "item",
        "version",
        "score",
        "size",
        "target",
        "copies",
        "lot",
        "cell",
        "matches",
        "dropped",
    ),
    *(
        "lines",
        "part",
        "position",
        "digest",
        "payload",
        "leaf",
        "label",
        "found",
        "_position",
        "with.dot",
    ),
)
WORD = re.compile(r"[^\W_]+")


def prose(
    seed: object,
    num_words: int,
    syllables: str = "ka lo mi ne ru ta vo shi pe du an el",
) -> str:
    """Generate random text in which nearly all words are distinct."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    extra_columns = (F.lit(f"my {name}").alias(name) for name in CLASHING_NAMES)
    return (
        create_small_df(spark, schema, rows).select("*", *extra_columns).repartition(3)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows using ``table``."""
    return table(spark, "doc_id bigint, text string", rows)


def database(
    data_dir: str | None = None, **tables: DataFrame
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir`` and each DataFrame."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet") if data_dir else ():
        connection.read_parquet(str(path)).create_view(path.stem)
    for name, df in tables.items():
        connection.register(name, df.drop(*CLASHING_NAMES).toArrow())
    return connection


def shingle_counts(text: str) -> Counter:
    """Count the occurrences of each five-word shingle in the text."""
    words = WORD.findall(text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Compute the weighted Jaccard similarity: sum of minimum counts / sum of maximum counts."""
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_components(
    values: Mapping, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    labels = {key: key for key in values}
    for left, right in combinations(values, 2):
        if labels[left] != labels[right] and has_edge(values[left], values[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
