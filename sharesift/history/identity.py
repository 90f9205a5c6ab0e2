"""Entity resolution for companies across ticker and name changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.history.snapshots import RECENCY_ORDER
from sharesift.operators.components import connected_components
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize


def build_identity_groups(history: DataFrame) -> DataFrame:
    """Group tickers into connected components linked by shared company names.

    Tickers that share a name are linked to the minimum ticker for that name rather than pairwise,
    so even a widely shared name adds only one edge per ticker.
    """
    aliases = materialize(
        history.groupBy("ticker", "name").agg(
            F.min("snapshot_ts").alias("first_ts"),
            F.max(F.struct(*RECENCY_ORDER)).alias("last_row"),
        )
    )
    valid_aliases = aliases.where(F.col("name") != "")
    hubs = valid_aliases.groupBy("name").agg(
        F.min("ticker").alias("hub"), F.count("*").alias("tickers")
    )
    edges = lookup_join(
        valid_aliases, hubs.where(F.col("tickers") > 1), ["name"]
    ).select("ticker", "hub")
    members = materialize(
        aliases.groupBy("ticker")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_row").alias("last_row"))
        .join(connected_components(edges).toDF("ticker", "root"), "ticker", "left")
        .withColumn("group_ticker", F.coalesce("root", "ticker"))
    )
    groups = members.groupBy("group_ticker").agg(
        F.count("*").alias("group_size"),
        F.max_by("ticker", "last_row").alias("current_ticker"),
        F.min("first_ts").alias("first_ts"),
    )
    return lookup_join(
        members.select("ticker", "group_ticker"), groups, ["group_ticker"]
    )
