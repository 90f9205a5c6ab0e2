"""Cross-document line deduplication, using an index that supports incremental inserts and deletes.

Exact tables track each line's document frequency. Sharded cuckoo filters store the lines whose count
has reached the threshold, so most lines are ruled out without a table lookup. The exact counts
determine when a line is added to or removed from a filter, which makes filter deletions safe. The index
never modifies texts: after documents are deleted, cleaning the original text again restores lines that
are no longer common.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sharesift.llm.cuckoo import CuckooFilter, ShardedFilters
from sharesift.llm.hashing import expand_runs
from sharesift.llm.tasks import (
    checkpoint_for_join,
    get_broadcast_limit,
    map_texts,
    checkpoint_rows,
    text_version,
)
from sharesift.session import get_shuffle_partitions

# Lines are identified by a 128-bit key hash. The high half selects the shard; the low half goes in the filter.
LINE_KEY = ["high", "low"]
LINES_SCHEMA = "doc_id bigint, version int, position int, high bigint, low bigint"
TABLE_SCHEMAS = {
    "holders": "high bigint, low bigint, doc_id bigint",
    "counts": "high bigint, low bigint, documents bigint, keeper bigint",
    "filters": "shard bigint, filter binary",
}


@dataclass(frozen=True)
class CommonLineRule:
    """A key of at least ``min_chars`` code points is common once it occurs in ``min_documents`` documents.

    A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """

    shards: int
    min_chars: int = 20
    min_documents: int = 3


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot and leave this one usable.

    Rows sharing a ``doc_id`` form one document, so inserts are idempotent. Rows with a null id
    are neither counted nor cleaned. A null or empty text is treated as one empty line.
    """

    rule: CommonLineRule
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, rule: CommonLineRule | None = None
    ) -> LineIndex:
        """Create an empty index, with one shard per shuffle partition by default."""
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in TABLE_SCHEMAS.values()
        )
        return cls(rule or CommonLineRule(get_shuffle_partitions(spark)), *tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load an index written by ``save``."""
        rule = CommonLineRule(**spark.read.parquet(f"{folder}/rule").first().asDict())
        return cls(
            rule,
            *(
                spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")
                for name in TABLE_SCHEMAS
            ),
        )

    def save(self, folder: str) -> None:
        """Write this snapshot to a new folder. The rule is written last, so a partial write cannot be loaded."""
        for name in TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        self.counts.sparkSession.createDataFrame([asdict(self.rule)]).write.parquet(
            f"{folder}/rule"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index without rereading previously indexed texts."""
        lines_df = map_texts(
            _with_text_version(docs),
            partial(_hash_long_lines, self.rule.min_chars),
            LINES_SCHEMA,
        )
        postings_df = lines_df.select(*LINE_KEY, "doc_id")
        added_df = checkpoint_rows(
            postings_df.distinct().join(self.holders, postings_df.columns, "left_anti")
        )
        base_counts_df = self.counts.withColumn("before", F.col("documents"))
        return self._recounted(
            self.holders.unionByName(added_df),
            base_counts_df,
            _count_contributions(added_df, 1, 0),
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored; no text is needed."""
        ids_df = doc_ids.select("doc_id").distinct()
        deleted_df = checkpoint_rows(self.holders.join(ids_df, "doc_id", "left_semi"))
        remaining_df = checkpoint_rows(self.holders.join(ids_df, "doc_id", "left_anti"))
        affected_keys_df = checkpoint_rows(deleted_df.select(*LINE_KEY).distinct())
        base_counts_df = self.counts.join(
            affected_keys_df, LINE_KEY, "left_anti"
        ).withColumn("before", F.col("documents"))
        contributions_df = _count_contributions(deleted_df, 0, 1).union(
            _count_contributions(
                remaining_df.join(affected_keys_df, LINE_KEY, "left_semi"), 1, 1
            )
        )
        return self._recounted(remaining_df, base_counts_df, contributions_df)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop each common line from every document containing it except the one with the largest id.

        For each input row, return ``row`` (the original columns), the cleaned ``text``, ``n_lines``
        (the original line count) and ``dropped`` (zero-based positions of removed lines). Texts with
        no dropped lines, including nulls, are unchanged. Empty input produces empty output.
        """
        common_df = self.counts.where(F.col("documents") >= self.rule.min_documents)
        dropped_df = (
            self._suspects(_with_text_version(docs))
            .join(common_df, LINE_KEY)
            .where(F.col("doc_id") != F.col("keeper"))
            .groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        )
        versioned_df = docs.select(
            "doc_id", text_version().alias("version"), F.struct("*").alias("row")
        )
        split_df = versioned_df.join(
            checkpoint_for_join(dropped_df), ["doc_id", "version"], "left"
        ).select(
            "row",
            "dropped",
            F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        )
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        cleaned_text = F.array_join(
            F.transform(retained_positions, lambda position: F.col("lines")[position]),
            "\n",
        )
        return split_df.select(
            "row",
            F.when(F.isnull("dropped"), F.col("row.text"))
            .otherwise(cleaned_text)
            .alias("text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.coalesce("dropped", F.array()).alias("dropped"),
        )

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.rule.shards)).alias("shard")

    def _recounted(
        self,
        postings_df: DataFrame,
        base_counts_df: DataFrame,
        contributions_df: DataFrame,
    ) -> LineIndex:
        """Reaggregate the counts and update the filters for keys that crossed the threshold."""
        sum_exprs = [F.sum(name).alias(name) for name in ("documents", "before")]
        counts_df = checkpoint_rows(
            base_counts_df.unionByName(contributions_df)
            .groupBy(LINE_KEY)
            .agg(*sum_exprs, F.max("keeper").alias("keeper"))
        )
        is_common, was_common = (
            F.col(name) >= self.rule.min_documents for name in ("documents", "before")
        )
        crossed_threshold_df = counts_df.where(is_common != was_common)
        changes_df = crossed_threshold_df.select(
            self._shard(), "low", is_common.alias("enters")
        )
        by_shard = changes_df.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters_df = checkpoint_rows(
            by_shard.applyInArrow(_update_filter, TABLE_SCHEMAS["filters"])
        )

        full_shards_df = filters_df.where(F.isnull("filter")).select("shard")
        if not full_shards_df.isEmpty():
            keys_df = (
                counts_df.where(is_common)
                .select(self._shard(), "low")
                .join(full_shards_df, "shard", "left_semi")
            )
            rebuilt_df = keys_df.groupBy("shard").applyInArrow(
                _build_filter, TABLE_SCHEMAS["filters"]
            )
            filters_df = checkpoint_rows(filters_df.dropna().union(rebuilt_df))
        nonzero_counts_df = counts_df.where(F.col("documents") > 0).drop("before")
        return replace(
            self, holders=postings_df, counts=nonzero_counts_df, filters=filters_df
        )

    def _suspects(self, texts_df: DataFrame) -> DataFrame:
        """Return the candidate lines that match their shard's cuckoo filter.

        The filters are broadcast if they fit within the broadcast limit. Otherwise, the distinct
        keys are cogrouped with the filters by shard.
        """
        rule = self.rule
        broadcast_limit = get_broadcast_limit(texts_df.sparkSession)
        if (
            self.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
        ) <= broadcast_limit:
            filters = ShardedFilters(dict(self.filters.collect()), rule.shards)
            return map_texts(
                texts_df, partial(_prefilter_lines, rule, filters), LINES_SCHEMA
            )
        lines_df = checkpoint_rows(
            map_texts(texts_df, partial(_hash_long_lines, rule.min_chars), LINES_SCHEMA)
        )
        by_shard = lines_df.select(self._shard(), *LINE_KEY).distinct().groupBy("shard")
        candidate_keys_df = by_shard.cogroup(
            self.filters.groupBy("shard")
        ).applyInArrow(_prefilter_keys, "high bigint, low bigint")
        return lines_df.join(checkpoint_rows(candidate_keys_df), LINE_KEY, "left_semi")


def dedup_lines(docs: DataFrame, rule: CommonLineRule | None = None) -> DataFrame:
    """Index a corpus and deduplicate its common lines; see ``LineIndex.clean``."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).clean(docs)


def _with_text_version(docs: DataFrame) -> DataFrame:
    valid_df = docs.where(F.col("doc_id").isNotNull())
    return valid_df.select(
        F.col("doc_id").cast("bigint"), text_version().alias("version"), "text"
    )


def _count_contributions(
    postings_df: DataFrame, count_after: int, count_before: int
) -> DataFrame:
    """Return each (line, document) posting's contribution to its key's count before and after the update."""
    retained_doc_id = F.when(F.lit(count_after > 0), F.col("doc_id"))
    columns = {
        "documents": F.lit(count_after),
        "before": F.lit(count_before),
        "keeper": retained_doc_id,
    }
    return postings_df.select(
        *LINE_KEY, *(column.alias(name) for name, column in columns.items())
    )


def _hash_long_lines(min_chars: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the ``LINES_SCHEMA`` columns for lines whose key has at least ``min_chars`` code points."""
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = b"".join(
        map(
            xxh3_128_digest,
            keys.take(eligible_indices).cast(pa.large_binary()).to_pylist(),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    row_indices, positions = (
        array[eligible_indices]
        for array in expand_runs(pc.list_value_length(lines).to_numpy())
    )
    return [
        batch["doc_id"].to_numpy()[row_indices],
        batch["version"].to_numpy()[row_indices],
        positions,
        high,
        low,
    ]


def _prefilter_lines(
    rule: CommonLineRule, filters: ShardedFilters, batch: pa.RecordBatch
) -> list[np.ndarray]:
    *_, high, low = columns = _hash_long_lines(rule.min_chars, batch)
    is_candidate = filters.contain(high % rule.shards, low)
    return [column[is_candidate] for column in columns]


def _prefilter_keys(keys: pa.Table, stored: pa.Table) -> pa.Table:
    shard_filter = ShardedFilters(
        dict(enumerate(stored["filter"].to_pylist())), shards=1
    )
    return keys.select(LINE_KEY).filter(shard_filter.contain(0, keys["low"].to_numpy()))


def _build_filter(keys: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter.of(np.sort(keys["low"].to_numpy()))
    return pa.table({"shard": keys["shard"][:1], "filter": [bytes(cuckoo_filter)]})


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's filter. The returned filter is null on overflow."""
    if not len(stored):
        return _build_filter(changes)
    keys = changes["low"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    cuckoo_filter.remove(keys[~is_insert])
    serialized = (
        bytes(cuckoo_filter) if cuckoo_filter.add(np.sort(keys[is_insert])) else None
    )
    return pa.table(
        {"shard": stored["shard"], "filter": pa.array([serialized], pa.binary())}
    )
