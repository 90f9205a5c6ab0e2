"""Portfolio selection and weighting methods that do not use a rank sum."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharesift.history.snapshots import latest_snapshots
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize, materialize_and_count
from sharesift.operators.selection import top_per_key
from sharesift.operators.sequences import Sequences, running_max
from sharesift.operators.slicing import choose_slice_count
from sharesift.screens.first_stage import FACTORS

PARETO_SORT_COLUMNS = ("minus_yield", "minus_roce")


def compute_sector_frontiers(companies: DataFrame, layers: int = 5) -> DataFrame:
    """Compute each sector's top Pareto layers on earnings yield and return on capital.

    Large inputs are first pruned within hash buckets. This is safe because a company outside the
    top layers of any subset of its sector is also outside those of the whole sector.
    """
    points, row_count = materialize_and_count(
        companies.select("ticker", "sector", F.lit(1).alias("layer"), *FACTORS)
        .dropna()
        .withColumns(
            {"minus_yield": -F.col("earnings_yield"), "minus_roce": -F.col("roce_pct")}
        )
    )
    if (num_buckets := choose_slice_count(points.sparkSession, row_count)) > 1:
        bucketed = points.withColumn(
            "part", F.pmod(F.hash("ticker"), F.lit(num_buckets))
        )
        bucket_sequences = Sequences("sector", PARETO_SORT_COLUMNS, cuts=None)
        candidates = _assign_pareto_layers(
            bucketed, bucket_sequences, layers, restart_on=["part"]
        )
        points, row_count = materialize_and_count(
            candidates.drop("part").withColumn("layer", F.lit(1))
        )
    return _assign_pareto_layers(
        points, Sequences.fit(points, "sector", PARETO_SORT_COLUMNS, row_count), layers
    ).drop(*PARETO_SORT_COLUMNS)


def _assign_pareto_layers(
    points: DataFrame, sequences: Sequences, layers: int, restart_on: Sequence[str] = ()
) -> DataFrame:
    """Scan in descending yield order once per layer, moving dominated points to the next layer.

    Every preceding point has an equal or higher yield, so a point is dominated if and only if
    the running maximum of (return on capital, yield) is greater than its own pair.
    """
    dominance_key = F.struct("roce_pct", "earnings_yield")
    for layer in range(1, layers + 1):
        in_current_layer = F.col("layer") == layer
        scanned = sequences.scan(
            points,
            restart_on,
            best=running_max(F.when(in_current_layer, dominance_key)),
        )
        is_dominated = in_current_layer & (F.col("best") > dominance_key)
        points = scanned.withColumn(
            "layer", F.col("layer") + is_dominated.cast("int")
        ).drop("best")
    return points.where(F.col("layer") <= layers)


def compute_capped_weights(
    universe: DataFrame, history: DataFrame, limit: float = 0.1
) -> DataFrame:
    """Compute market-cap weights per index, redistributing weight above ``limit`` to other members.

    Iterative capping and redistribution converges to ``min(limit, scale * market_cap)``. If the
    k largest members are capped, the scale is ``(1 - k * limit) / total uncapped market cap``,
    and the correct k maximises the scale. At most ``1 / limit`` members can be capped, so only
    that many per index are sorted.
    """
    market_cap = F.col("market_cap_m")
    members = materialize(
        universe.join(latest_snapshots(history), "ticker")
        .select("ticker", "index_name", market_cap)
        .where(market_cap > 0)
    )
    top_members = top_per_key(
        members,
        ["index_name"],
        [market_cap.desc(), "ticker"],
        math.ceil(1 / limit),
        "place",
    )
    totals = (
        members.join(top_members.select("ticker", "place"), "ticker", "left")
        .groupBy("index_name")
        .agg(
            F.sum(market_cap).alias("total_cap"),
            F.sum(F.when(F.isnull("place"), market_cap).otherwise(0)).alias(
                "smaller_caps"
            ),
            F.greatest(F.lit(limit), 1 / F.count("*")).alias("weight_limit"),
        )
    )
    cumulative_window = Window.partitionBy("index_name").orderBy(F.desc("place"))
    uncapped_total = F.col("smaller_caps") + F.sum(market_cap).over(cumulative_window)
    scales = (
        top_members.join(totals, "index_name")
        .withColumn(
            "scale", (1 - (F.col("place") - 1) * F.col("weight_limit")) / uncapped_total
        )
        .groupBy("index_name", "total_cap", "weight_limit")
        .agg(F.max("scale").alias("scale"))
    )
    return lookup_join(members, scales, ["index_name"]).select(
        *members.columns,
        (market_cap / F.col("total_cap")).alias("raw_weight"),
        "weight_limit",
        F.least("weight_limit", F.col("scale") * market_cap).alias("capped_weight"),
    )
