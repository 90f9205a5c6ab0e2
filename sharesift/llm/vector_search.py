"""Approximate nearest-neighbour search by inner product, using a k-means tree.

Every vector is assigned to a leaf. A query visits its most promising leaves and is scored exactly against
their vectors. The number of leaves to visit is calibrated against brute force on the actual data: few if
the vectors form clusters, most if they do not.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.llm.kmeans_tree import KMeansTree
from sharesift.llm.tasks import draw_rows, map_arrow_batches, checkpoint_rows
from sharesift.operators.selection import first_per_key, top_per_key

log = logging.getLogger(__name__)

QUERIES_PER_BATCH = 256
ROUTES_SCHEMA = "vec_id bigint, embedding array<double>, pack int, leaves array<int>"
RESULTS_SCHEMA = "query_id bigint, vec_id bigint, leaf bigint, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the index.

    The tree is fitted on ``sample_rows`` vectors, and ``calibration_queries`` queries are also answered
    by brute force. A task processes about ``block_rows`` vectors and as many queries.
    """

    recall: float = 0.95
    sample_rows: int = 20_000
    branching: int = 16
    leaf_size: int = 32
    calibration_queries: int = 300
    block_rows: int = 8192


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors with their leaf assignments, the tree, and the vector count per leaf."""

    rows: DataFrame
    tree: KMeansTree | None
    leaf_sizes: dict[int, int]
    settings: SearchConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchConfig | None = None
    ) -> VectorIndex:
        """Index rows of (vec_id, embedding); other columns are ignored.

        A vector is excluded if it or its id is null, it is zero, it has a null or non-finite component,
        or its dimension is not the most common one. For duplicate ids, the vector that sorts first is kept.
        """
        settings = settings or SearchConfig()
        valid_vectors = _prepare_vectors(vectors)
        squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
        shapes = valid_vectors.groupBy(F.size("embedding").alias("length")).agg(
            F.count("*").alias("rows"), F.sqrt(F.max(squared_norm)).alias("radius")
        )
        shape = shapes.orderBy(F.desc("rows"), "length").first()
        if shape is None:
            return cls(valid_vectors, None, {}, settings)
        valid_vectors = valid_vectors.where(F.size("embedding") == shape.length)
        sample = _embedding_matrix(
            draw_rows(valid_vectors, "vec_id", settings.sample_rows)
            .toArrow()
            .sort_by("vec_id")
        )
        tree = KMeansTree.fit(
            sample, shape.radius, settings.branching, settings.leaf_size
        )

        def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            return (
                (*batch.columns, tree.leaves_of(_embedding_matrix(batch)))
                for batch in batches
            )

        rows = checkpoint_rows(
            map_arrow_batches(
                valid_vectors,
                assign_leaves,
                "vec_id bigint, embedding array<double>, leaf bigint",
            )
        )
        return cls(rows, tree, dict(rows.groupBy("leaf").count().collect()), settings)

    def nearest(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` found per query.

        Queries have the same schema and validation rules as indexed vectors. The vector with a query's
        own id is excluded. Ties go to the lower id. A query returns all candidates if there are fewer
        than ``k``, so an empty index returns no rows.
        """
        if self.tree is None:
            results = _top_k_per_query(
                self.rows.sparkSession.createDataFrame([], RESULTS_SCHEMA), k
            )
        else:
            queries = _prepare_vectors(queries).where(
                F.size("embedding") == self.tree.centres.shape[1] - 1
            )
            results = self._search(queries, k, self._calibrate(queries, k))
        return results.select("query_id", "rank", "vec_id", "score")

    def _calibrate(self, queries: DataFrame, k: int) -> int:
        """Return the fewest leaf visits that put sample recall two standard errors above the target."""
        sample = checkpoint_rows(
            draw_rows(queries, "vec_id", self.settings.calibration_queries)
        )
        ground_truth = self._search(sample, k, len(self.leaf_sizes))
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        if not true_leaves:
            return len(self.leaf_sizes)
        vectors = dict(sample.collect())
        recall_curves = []
        for query_id, leaves in sorted(true_leaves.items()):
            visit_order = filter(
                self.leaf_sizes.__contains__,
                self.tree.best_bins(np.array(vectors[query_id])),
            )
            leaf_ranks = {leaf: rank for rank, leaf in enumerate(visit_order)}
            hits = np.bincount(
                [leaf_ranks[leaf] for leaf in leaves], minlength=len(leaf_ranks)
            )
            recall_curves.append(hits.cumsum() / len(leaves))
        recalls = np.mean(recall_curves, axis=0)
        lower_bounds = recalls - 2 * np.std(recall_curves, axis=0) / math.sqrt(
            len(recall_curves)
        )
        visits = int(np.argmax(lower_bounds >= self.settings.recall)) + 1
        log.info(
            "visiting %d of %d leaves for a recall of %.3f",
            visits,
            len(recalls),
            recalls[visits - 1],
        )
        return visits

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Route each query to the blocks that contain its leaves, and search them.

        Adjacent leaves are grouped by ``pack``, oversized packs are salted by ``slice``, and queries are
        bucketed by ``lot``. This bounds the vectors and queries per task even if most vectors are equal.
        """
        block_rows = self.settings.block_rows
        pack_of, slices_per_pack = _pack_leaves(
            self.leaf_sizes, len(self.tree.children), block_rows
        )
        num_query_buckets = max(math.ceil(queries.count() / block_rows), 1)
        slice_count = F.lit(slices_per_pack)[F.col("pack")]
        candidates = self.rows.withColumn(
            "pack", F.lit(pack_of)[F.col("leaf").cast("int")]
        ).select(
            "*",
            F.pmod(F.hash("vec_id"), slice_count).alias("slice"),
            F.explode(F.sequence(F.lit(0), F.lit(num_query_buckets - 1))).alias("lot"),
        )
        route = partial(
            _route_queries, self.tree, self.leaf_sizes, pack_of.tolist(), visits, k + 1
        )
        routed_queries = map_arrow_batches(queries, route, ROUTES_SCHEMA).select(
            "*",
            F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("slice"),
            F.pmod(F.hash("vec_id"), F.lit(num_query_buckets)).alias("lot"),
        )
        block_key = ["pack", "slice", "lot"]
        cogrouped = routed_queries.groupBy(block_key).cogroup(
            candidates.groupBy(block_key)
        )
        return _top_k_per_query(
            cogrouped.applyInArrow(
                lambda left, right: _search_block(k, left, right), RESULTS_SCHEMA
            ),
            k,
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return checkpoint_rows(first_per_key(valid_vectors, ["vec_id"], ["embedding"]))


def _top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    return top_per_key(results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _pack_leaves(
    leaf_sizes: dict[int, int], num_nodes: int, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group adjacent leaves into packs, and return each leaf's pack and each pack's slice count."""
    pack_of = np.zeros(num_nodes, np.int32)
    pack_sizes = []
    for leaf, size in sorted(leaf_sizes.items()):
        if not pack_sizes or pack_sizes[-1] + size > block_rows:
            pack_sizes.append(0)
        pack_of[leaf] = len(pack_sizes) - 1
        pack_sizes[-1] += size
    return pack_of, np.ceil(np.array(pack_sizes) / block_rows).astype(np.int32)


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _batch_queries(
    queries: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        queries[i : i + QUERIES_PER_BATCH]
        for i in range(0, len(queries), QUERIES_PER_BATCH)
    )


def _route_queries(
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    pack_of: list[int],
    visits: int,
    min_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Yield the leaves to visit per query and pack, exceeding ``visits`` if needed to cover ``min_rows``."""
    for batch in chain.from_iterable(map(_batch_queries, batches)):
        routes: dict[tuple[int, int], list[int]] = {}
        for query_index, query in enumerate(_embedding_matrix(batch)):
            covered_rows = 0
            for num_visited, leaf in enumerate(
                filter(leaf_sizes.__contains__, tree.best_bins(query))
            ):
                if num_visited >= visits and covered_rows >= min_rows:
                    break
                routes.setdefault((query_index, pack_of[leaf]), []).append(leaf)
                covered_rows += leaf_sizes[leaf]
        query_indices, packs = map(list, zip(*routes, strict=True))
        yield *batch.take(query_indices).columns, packs, list(routes.values())


def _search_block(k: int, routed_queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query's top ``k`` among the block's vectors in the leaves that it visits."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    candidates = candidates.sort_by("leaf")
    for batch in _batch_queries(routed_queries) if len(candidates) else ():
        results += _top_k_in_leaves(k, batch, candidates)
    query_ids, row_indices, scores = map(np.concatenate, zip(*results, strict=True))
    neighbours = {
        name: candidates[name].take(row_indices) for name in ("vec_id", "leaf")
    }
    return pa.table({"query_id": query_ids, **neighbours, "score": scores})


def _top_k_in_leaves(
    k: int, routed_queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple]:
    queries = _embedding_matrix(routed_queries)
    vectors = _embedding_matrix(candidates)
    ids = candidates["vec_id"].to_numpy()
    query_indices, visited_leaves = (
        f(routed_queries["leaves"]).to_numpy()
        for f in (pc.list_parent_indices, pc.list_flatten)
    )
    products = np.full((len(queries), len(vectors)), -np.inf)
    leaves, starts, sizes = np.unique(
        candidates["leaf"].to_numpy(), return_index=True, return_counts=True
    )
    for leaf, start, end in zip(leaves, starts, starts + sizes, strict=True):
        leaf_query_indices = query_indices[visited_leaves == leaf]
        products[leaf_query_indices, start:end] = (
            queries[leaf_query_indices] @ vectors[start:end].T
        )

    # Floating-point rounding in a matrix product depends on its shape. Rescore the top candidates with
    # a sequential sum, so that equal vectors tie exactly regardless of their leaf or block.
    tolerances = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_ids = routed_queries["vec_id"].to_numpy()
    for query_id, query, approx_scores, tolerance in zip(
        query_ids, queries, products, tolerances, strict=True
    ):
        approx_scores[ids == query_id] = -np.inf
        cutoff = (
            np.partition(approx_scores, -k)[-k] - tolerance
            if len(approx_scores) > k
            else -np.inf
        )
        row_indices = np.flatnonzero(
            (approx_scores >= cutoff) & (approx_scores > -np.inf)
        )
        scores = np.cumsum(vectors[row_indices] * query, axis=1)[:, -1]
        top_k = np.lexsort((ids[row_indices], -scores))[:k]
        yield np.full(len(top_k), query_id), row_indices[top_k], scores[top_k]
