"""A directory of saved pages, each stored as a UTF-8 file whose path encodes its URL.

The URL is percent-encoded and split across subdirectories to stay within file name length limits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.operators.frames import create_small_df, union_by_name
from sharesift.operators.lineage import materialize
from sharesift.session import get_shuffle_partitions
from sharesift.sources.files import HadoopFileSystem, resolve_arrow_file_system

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prefix for each path segment. It never appears in an encoded URL, and it prevents a segment from
# starting with a dot or an underscore, which Spark would treat as a hidden file.
SEGMENT_MARKER = "~"
SEGMENT_LENGTH = 200
SUFFIX = ".html"
PAGES_PER_BATCH = 256


def page_path(url: Column) -> Column:
    """Return the file path for a URL, relative to the page directory."""
    encoded = F.replace(F.url_encode(url), F.lit("*"), F.lit("%2A"))
    segments = F.regexp_extract_all(encoded, F.lit(f".{{1,{SEGMENT_LENGTH}}}"), 0)
    return F.concat(
        F.lit(SEGMENT_MARKER),
        F.array_join(segments, f"/{SEGMENT_MARKER}"),
        F.lit(SUFFIX),
    )


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``url`` and ``html`` of every saved page, preserving each file's bytes.

    Executors list the subdirectories breadth-first and read the files. Spark's built-in file source would
    collect the full listing on the driver, and it skips empty files, which are still valid pages.
    """
    root = HadoopFileSystem(spark, folder).qualified(folder)
    num_partitions = get_shuffle_partitions(spark)
    dirs_df = create_small_df(spark, "path string", [("",)])
    level_dfs = []
    while not dirs_df.isEmpty():
        entries_df = dirs_df.repartition(num_partitions).mapInArrow(
            partial(_list_directories, root), "path string, is_file boolean"
        )
        level_dfs.append(
            materialize(entries_df.where(~F.col("path").rlike(r"/[._][^/]*\z")))
        )
        dirs_df = level_dfs[-1].where(~F.col("is_file")).select("path")
    segments = F.regexp_extract("path", rf"((?:/{SEGMENT_MARKER}[^/]*)+)\{SUFFIX}\z", 1)
    files_df = (
        union_by_name(level_dfs)
        .where(F.col("is_file") & (segments != ""))
        .select("path")
    )
    pages_df = files_df.repartition(num_partitions, "path").mapInArrow(
        partial(_read_files, root), "path string, html binary"
    )
    url = F.url_decode(F.replace(segments, F.lit(f"/{SEGMENT_MARKER}")))
    return pages_df.select(url.alias("url"), F.col("html").cast("string"))


def _list_directories(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_file_system(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            if entries := fs.get_file_info(FileSelector(base_path + folder)):
                paths = [f"{folder}/{entry.base_name}" for entry in entries]
                yield pa.record_batch(
                    {"path": paths, "is_file": [entry.is_file for entry in entries]}
                )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_arrow_file_system(root)

    def read_bytes(path: str) -> bytes:
        with fs.open_input_stream(base_path + path, compression=None) as file:
            return file.read()

    for batch in batches:
        for chunk in (
            batch[i : i + PAGES_PER_BATCH]
            for i in range(0, len(batch), PAGES_PER_BATCH)
        ):
            yield chunk.append_column(
                "html",
                pa.array(map(read_bytes, chunk["path"].to_pylist()), pa.binary()),
            )
