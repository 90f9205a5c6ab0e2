"""Write web archives (WARC) and read them through an index.

The writer indexes every record by file, offset, length, URL and digest. A reader selects index rows and
fetches only those byte ranges, coalescing nearby ranges into a single read. Tasks access the archives
through Arrow's file systems, so they can be stored on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharesift.llm.hashing import run_offsets
from sharesift.llm.tasks import map_arrow_batches, checkpoint_rows, slice_by_bytes
from sharesift.llm.warc_format import (
    DIGEST_PREFIX,
    PAGE_ID_HEADER,
    coalesce_ranges,
    decode_record,
    encode_record,
)
from sharesift.session import get_shuffle_partitions
from sharesift.sources.files import HadoopFileSystem, resolve_arrow_file_system

PAGE_SCHEMA = "page_id bigint, url string, record_type string"
INDEX_SCHEMA = (
    f"{PAGE_SCHEMA}, digest string, file string, offset bigint, length bigint"
)
RECORDS_SCHEMA = f"{PAGE_SCHEMA}, record_id string, original_id string, payload binary"
# Reading through a gap of this size costs about as much as another request.
MAX_GAP_BYTES = 256 * 1024
MAX_READ_BYTES = 4 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1024**3,
) -> DataFrame:
    """Write a record per row of (page_id, url, html) to a new folder, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest id is stored and
    the others become revisit records. Null ids sort last, and the URL breaks ties. Null html is an empty
    payload, and a null URL is written as ``about:blank``. Duplicate rows produce duplicate records. Other
    columns are ignored, and empty input produces an empty index.

    Each task attempt writes its own files, and only files listed in the index are read, so executor
    loss cannot cause duplicate or partially written records.
    """
    spark = pages.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    ).withColumn(
        "record_id",
        F.regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"),
    )

    first_record = F.min(
        F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "url", "record_id")
    )
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    revisit_target = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    with_originals = records.join(
        checkpoint_rows(originals), "digest", "left"
    ).withColumn("original", revisit_target)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    map_arrow_batches(
        with_originals, partial(_write_files, folder, date, file_bytes), INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record. Filter or join it, then pass it to ``read_records``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each index row. Revisit records have an ``original_id`` instead of a payload.

    A corrupt record or a payload digest mismatch fails the job.
    """
    spark = index_rows.sparkSession
    ranges = (
        index_rows.select(
            "file", "offset", (F.col("offset") + F.col("length")).alias("end")
        )
        .repartition(
            get_shuffle_partitions(spark),
            "file",
            F.floor(F.col("offset") / MAX_READ_BYTES),
        )
        .sortWithinPartitions("file", "offset")
    )
    return map_arrow_batches(
        ranges,
        partial(_read_ranges, HadoopFileSystem(spark, folder).qualified(folder)),
        RECORDS_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, adding that page id as ``refers_to``.

    These are null if the response is missing from ``records``, so select by digest to include it.
    """
    records = checkpoint_rows(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = responses.select("record_id", "page_id", *columns).toDF(
        "original_id", "refers_to", *columns
    )
    revisits = records.where(is_revisit).drop(*columns)
    resolved = revisits.join(
        checkpoint_rows(originals.dropDuplicates(["original_id"])),
        "original_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    fs, path = resolve_arrow_file_system(f"{folder}/archives")
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    for first_chunk in chunks:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}", compression=None) as archive:
            for chunk in chain([first_chunk], chunks):
                pages = chunk.to_pylist()
                gzip_members = [encode_record(page, date) for page in pages]
                archive.write(b"".join(gzip_members))
                lengths = list(map(len, gzip_members))
                *offsets, bytes_written = bytes_written + run_offsets(lengths)
                record_types = [
                    "revisit" if page["original"] else "response" for page in pages
                ]
                file_names = [file_name] * len(chunk)
                yield chunk["page_id"], chunk["url"], record_types, chunk[
                    "digest"
                ], file_names, offsets, lengths
                if bytes_written >= file_bytes:
                    break


def _read_ranges(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    fs, path = resolve_arrow_file_system(f"{folder}/archives")
    for batch in batches:
        for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
            with fs.open_input_file(f"{path}/{file_name}") as archive:
                for range_group in coalesce_ranges(
                    [(row["offset"], row["end"]) for row in rows],
                    MAX_GAP_BYTES,
                    MAX_READ_BYTES,
                ):
                    base_offset = range_group[0][0]
                    buffer = archive.read_at(
                        range_group[-1][1] - base_offset, base_offset
                    )
                    records = (
                        _decode_row(buffer[start - base_offset : end - base_offset])
                        for start, end in range_group
                    )
                    yield tuple(zip(*records, strict=True))


def _decode_row(gzip_member: bytes) -> tuple:
    headers, payload = decode_record(gzip_member)
    record_type = headers["warc-type"]
    record_id = headers["warc-record-id"]
    page_id = headers.get(PAGE_ID_HEADER.lower())
    if record_type == "revisit":
        payload = None
    elif (
        headers["warc-payload-digest"]
        != DIGEST_PREFIX + hashlib.sha256(payload).hexdigest()
    ):
        raise ValueError(f"the payload of {record_id} does not have its digest")
    url = headers["warc-target-uri"]
    original_id = headers.get("warc-refers-to")
    return page_id and int(page_id), url, record_type, record_id, original_id, payload
