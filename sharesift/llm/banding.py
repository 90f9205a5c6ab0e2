"""Cluster similar items using MinHash LSH banding, verifying every edge with exact Jaccard similarity.

Items whose signatures match in a band share a bucket. Buckets are never expanded into candidate pairs:

1. Overlapping buckets are grouped, so an item's set is shuffled per group rather than per band.
2. Each group is split into blocks of bounded size. The group's hub, the item in the largest buckets, is
   replicated to every block. A task finds the clusters within a block and emits one edge per item.
3. Items linked to the hub already form one cluster. Only the remaining items (outliers) are compared
   with every block, so a large cluster of near-duplicates takes linear work and no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.llm.collisions import find_hash_collisions
from sharesift.llm.hashing import splitmix64
from sharesift.llm.tasks import (
    to_list_array,
    map_arrow_batches,
    checkpoint_rows,
    hide_partitioning,
)
from sharesift.operators.components import connected_components
from sharesift.session import get_shuffle_partitions

# Each item counts as at least this many elements when sizing blocks, which limits the items per block.
ELEMENTS_PER_ITEM = 2048
# Hub comparisons are cheapest in small blocks. Outliers are replicated to every block, so they use larger ones.
OUTLIER_FACTOR = 4
COLUMNS_PER_BATCH = 4096
EDGES_PER_BATCH = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair exactly at ``threshold`` shares a bucket with probability at least ``recall``, and more
    similar pairs are far less likely to be missed. ``block_items`` only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 128
    recall: float = 0.9999
    block_items: int = 64

    def bands(self) -> tuple[int, int]:
        """Return (band count, band size), using the longest bands that meet the recall to limit false positives."""
        for band_size in range(self.hashes, 0, -1):
            num_bands = self.hashes // band_size
            if 1 - (1 - self.threshold**band_size) ** num_bands >= self.recall:
                return num_bands, band_size
        raise ValueError(
            f"{self.hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def buckets(self, signatures: np.ndarray) -> pa.Array:
        """Return one bucket key per band for each signature (a row of ``hashes`` unsigned values)."""
        num_bands, band_size = self.bands()
        salted = splitmix64(
            signatures[:, : num_bands * band_size], np.arange(num_bands * band_size)
        )
        keys = salted.reshape(-1, num_bands, band_size).sum(axis=2, dtype=np.uint64)
        return to_list_array(keys, np.full(len(keys), num_bands))


def cluster_similar_items(
    sketches: DataFrame,
    get_sets: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Replace the ``size`` and ``buckets`` of each ``item`` with ``root``, the minimum item in its cluster.

    ``get_sets`` takes a DataFrame of items and adds each item's distinct ``elements``. Two items are
    linked if the Jaccard similarity of their sets meets the threshold. Empty sets are never linked.
    """
    members = _assign_bucket_groups(sketches.where(F.col("size") > 0))
    hub = F.max_by("item", F.struct("crowd", "item"))
    num_blocks = _block_count(config.block_items).alias("blocks")
    groups = hide_partitioning(
        members.groupBy("group").agg(hub.alias("hub"), num_blocks)
    )
    members = checkpoint_rows(members.join(groups, "group").drop("crowd"))
    sets = checkpoint_rows(get_sets(members.select("item").distinct()))
    find_edges = partial(_link_in_tiles, sets=sets, threshold=config.threshold)

    is_hub = F.col("item") == F.col("hub")
    target_blocks = F.when(is_hub, _all_blocks("blocks")).otherwise(
        F.array(_assigned_block("blocks"))
    )
    edges = checkpoint_rows(
        find_edges(members.withColumn("tile", F.explode(target_blocks)))
    )

    multi_block = members.where(F.col("blocks") > 1).withColumn(
        "blocks", F.ceil(F.col("blocks") / OUTLIER_FACTOR)
    )
    hub_edges = edges.select("group", "item", F.col("label").alias("hub"))
    outliers = checkpoint_rows(
        multi_block.where(~is_hub).join(
            hub_edges, ["group", "item", "hub"], "left_anti"
        )
    )
    if not outliers.isEmpty():
        num_outlier_blocks = _block_count(OUTLIER_FACTOR * config.block_items).alias(
            "stray_blocks"
        )
        outlier_blocks = hide_partitioning(
            outliers.groupBy("group").agg(num_outlier_blocks)
        )
        row_tiles = F.transform(
            _all_blocks("blocks"),
            lambda block: F.array(_assigned_block("stray_blocks"), block),
        )
        col_tiles = F.transform(
            _all_blocks("stray_blocks"),
            lambda block: F.array(block, _assigned_block("blocks")),
        )
        tiled_outliers = outliers.join(outlier_blocks, "group").withColumn(
            "tile", F.explode(row_tiles)
        )
        tiled_members = multi_block.join(outlier_blocks, "group").withColumn(
            "tile", F.explode(col_tiles)
        )
        edges = edges.union(find_edges(tiled_outliers.unionByName(tiled_members)))
    roots = connected_components(_compress_edges(edges)).toDF("item", "root")
    clustered = sketches.drop("size", "buckets").join(roots, "item", "left")
    return checkpoint_rows(clustered.withColumn("root", F.coalesce("root", "item")))


def _compress_edges(edges: DataFrame) -> DataFrame:
    """Convert each bounded batch of edges to star graphs, so connected components needs fewer passes."""
    edges = checkpoint_rows(edges.select("item", "label"))
    coalesced = edges.coalesce(edges.count() // EDGES_PER_BATCH + 1)
    return map_arrow_batches(coalesced, _to_star_edges, "item bigint, label bigint")


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def find_root(item: int) -> int:
        while (parent := parents.get(item, item)) != item:
            parents[item] = parents.get(parent, parent)
            item = parent
        return item

    edges = (
        edge
        for batch in batches
        for edge in zip(*batch.to_pydict().values(), strict=True)
    )
    for edge_batch in batched(edges, EDGES_PER_BATCH):
        parents: dict[int, int] = {}
        for edge in edge_batch:
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
        yield list(parents), list(map(find_root, parents))


def _block_count(items_per_block: int) -> Column:
    return F.ceil(
        F.sum(F.greatest("size", F.lit(ELEMENTS_PER_ITEM)))
        / (items_per_block * ELEMENTS_PER_ITEM)
    )


def _assigned_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("item"), F.col(num_blocks_col))


def _all_blocks(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks_col) - 1)


def _assign_bucket_groups(sketches: DataFrame) -> DataFrame:
    """Return ``group``, ``item``, ``size`` and ``crowd``, with each shared bucket contained in one group.

    A bucket's pivot is its minimum item. Its group is the minimum pivot across that item's buckets.
    """
    entries = checkpoint_rows(
        find_hash_collisions(
            sketches.selectExpr("item", "size", "buckets AS bucket"), "bucket"
        )
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("item").alias("pivot"), F.count("*").alias("crowd")
    )
    bucket_members = entries.join(hide_partitioning(buckets), "bucket")
    total_bucket_size = F.sum("crowd").alias("crowd")
    pivots = checkpoint_rows(
        bucket_members.groupBy("pivot", "item", "size").agg(total_bucket_size)
    )
    pivot_groups = hide_partitioning(
        pivots.groupBy("item").agg(F.min("pivot")).toDF("pivot", "group")
    )
    return checkpoint_rows(
        pivots.join(pivot_groups, "pivot")
        .groupBy("group", "item", "size")
        .agg(total_bucket_size)
    )


def _link_in_tiles(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Link each item to the first item of its cluster within the tile. The hub always sorts first."""
    is_hub = (F.col("item") == F.col("hub")).alias("is_hub")
    tiles = (
        placed.select("group", "tile", "item", is_hub)
        .join(sets, "item")
        .repartition(get_shuffle_partitions(placed.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("is_hub"), "item")
    )
    return map_arrow_batches(
        tiles,
        partial(_link_batches, threshold),
        "group bigint, item bigint, label bigint",
    )


def _link_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            elements = batch["elements"].values.to_numpy()
            offsets = batch["elements"].offsets.to_numpy()
            keys = (batch[name].to_pylist() for name in ("group", "tile", "item"))
            yield from zip(*keys, np.split(elements, offsets)[1:-1], strict=True)

    def iter_edges() -> Iterator[tuple]:
        for (group, _), tile in groupby(iter_rows(), itemgetter(0, 1)):
            sets = {item: elements for _, _, item, elements in tile}
            items = list(sets)
            roots = _find_cluster_roots(
                jaccard_matrix(list(sets.values())) >= threshold
            )
            yield from (
                (group, items[i], items[root])
                for i, root in enumerate(roots)
                if i != root
            )

    return (
        tuple(zip(*edge_batch, strict=True))
        for edge_batch in batched(iter_edges(), 10_000)
    )


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying incidence matrices of the shared elements."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    equals_previous = np.concatenate(([False], np.diff(elements[order]) == 0, [False]))
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, COLUMNS_PER_BATCH):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), min(COLUMNS_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _find_cluster_roots(adjacency: np.ndarray) -> list[int]:
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    return roots.tolist()
