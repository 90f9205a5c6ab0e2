"""Tests for both stages of the screen using hand-written cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from sharesift.operators.frames import create_small_df
from sharesift.schemas import HISTORY, RATING_COUNTS, STATEMENTS, UNIVERSE
from sharesift.screens.first_stage import shortlist
from sharesift.screens.portfolios import (
    compute_capped_weights,
    compute_sector_frontiers,
)
from sharesift.settings import ScreenConfig
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal

# The 27 rows of a historical report. Each holds the first-stage rank, the rating counts from buy to
# sell, the recorded (score, analyst rank, final rank), and the same three under weighted scoring.
OLD_REPORT = [
    (12, (8, 0, 5, 0, 1), ("888005", 3, 1), (25, 6.5, 5)),
    (6, (5, 0, 4, 0, 1), ("555004", 11, 2), (15, 12, 3.5)),
    (13.5, (7, 2, 5, 0, 1), ("777225", 4, 3), (26, 4.5, 3.5)),
    (18, (9, 0, 4, 0, 0), ("999004", 1, 4.5), (31, 1.5, 7)),
    (11, (5, 1, 3, 0, 0), ("555113", 8, 4.5), (20, 8, 6)),
    (10, (5, 0, 5, 0, 3), ("555005", 10, 6), (8, 18, 15)),
    (3, (3, 0, 5, 0, 3), ("333005", 19, 7.5), (2, 23, 9)),
    (4, (3, 0, 6, 1, 3), ("333006", 18, 7.5), (2, 23, 12)),
    (2, (2, 1, 4, 0, 0), ("222114", 21, 9), (12, 15.5, 2)),
    (1, (2, 0, 7, 1, 3), ("222007", 22.5, 10), (0, 26, 12)),
    (7, (3, 0, 9, 1, 4), ("333009", 17, 11), (1, 25, 17)),
    (15, (5, 0, 3, 1, 0), ("555003", 12, 12), (17, 10, 8)),
    (16, (5, 0, 1, 0, 0), ("555001", 13, 13.5), (16, 11, 12)),
    (9, (3, 0, 11, 2, 6), ("3330011", 20, 13.5), (-6, 27, 20)),
    (13.5, (4, 0, 2, 0, 0), ("444002", 16, 15), (14, 13.5, 12)),
    (25.5, (7, 1, 5, 1, 0), ("777115", 5, 16), (27, 3, 16)),
    (17, (4, 0, 6, 0, 4), ("444006", 14, 17), (2, 23, 23)),
    (22.5, (5, 1, 13, 0, 1), ("5551113", 9, 18.5), (26, 4.5, 12)),
    (25.5, (7, 0, 5, 0, 2), ("777005", 6, 18.5), (18, 9, 18)),
    (30, (8, 1, 3, 0, 1), ("888113", 2, 20.5), (25, 6.5, 21)),
    (5, (10, 0, 2, 1, 0), ("101010002", 27, 20.5), (31, 1.5, 1)),
    (19.5, (4, 0, 4, 0, 1), ("444004", 15, 22), (12, 15.5, 19)),
    (30, (6, 0, 5, 1, 2), ("666005", 7, 23), (14, 13.5, 26)),
    (19.5, (2, 0, 3, 0, 1), ("222003", 25, 24), (5, 20.5, 23)),
    (22.5, (2, 0, 7, 0, 2), ("222007", 22.5, 25), (5, 20.5, 25)),
    (21, (1, 0, 3, 0, 0), ("111003", 26, 26), (6, 19, 23)),
    (27, (2, 0, 4, 0, 0), ("222004", 24, 27), (10, 17, 27)),
]


@pytest.mark.parametrize(
    ("screen", "expected"),
    [
        (ScreenConfig(), [("A", 1.5), ("B", 1.5), ("GAP", None), ("ZERO", None)]),
        (ScreenConfig(size=1), [("A", 1.5)]),
        (ScreenConfig(size=2, on_zero="infinity"), [("ZERO", 1), ("A", 2.5)]),
    ],
)
def test_first_stage_uses_latest_snapshots_without_forward_fill(
    spark, screen, expected
):
    columns = ("ticker", "snapshot_ts", "market_cap_m", "roce_pct")
    old_ts = datetime(2001, 1, 1)
    new_ts = datetime(2025, 1, 1)
    snapshots = [
        ("B", new_ts, 100, 1),
        ("B", new_ts, 100, 20),
        ("B", old_ts, 100, 99),
        ("A", old_ts, 100, 20),
        ("GAP", old_ts, 100, 99),
        ("GAP", new_ts, 50, None),
        ("ZERO", new_ts, 0, 30),
        ("NO STATEMENT", new_ts, 1, 99),
    ]
    history = [
        {"seq": i, **dict(zip(columns, row, strict=True))}
        for i, row in enumerate(snapshots)
    ]
    items = {
        "period_pos": 0,
        "operating_profit": "10",
        "total_liabilities": "1,000",
        "cash": "1000",
    }
    statements = [
        {"ticker": ticker, **items} for ticker in ("A", "B", "B", "GAP", "ZERO")
    ]
    result = shortlist(
        make_dataframe(spark, HISTORY, history),
        make_dataframe(spark, STATEMENTS, statements),
        screen,
    )
    assert (
        result.orderBy("list_pos").select("ticker", "first_stage_rank").collect()
        == expected
    )


def test_pareto_frontier_layers_include_all_non_dominated_companies(spark, any_size):
    rows = [
        (f"T{n}-{layer}", "s", n, -n - layer)
        for n in range(30)
        for layer in range(1, 4)
    ]
    schema = "ticker string, sector string, earnings_yield double, roce_pct double"
    companies = create_small_df(spark, schema, rows)
    expected = [
        (ticker, int(ticker[-1])) for ticker, *_ in rows if not ticker.endswith("3")
    ]
    assert_rows_equal(
        compute_sector_frontiers(companies, layers=2).select("ticker", "layer"),
        expected,
    )


def test_weights_pushed_over_limit_by_redistribution_are_also_capped(spark):
    market_caps = {"A": 1e18, "B": 30, "C": 10, "D": 5, "E": 5}
    snapshot_ts = datetime(2025, 1, 1)
    history = [
        {
            "seq": i,
            "ticker": ticker,
            "snapshot_ts": snapshot_ts,
            "market_cap_m": market_cap,
        }
        for i, (ticker, market_cap) in enumerate(market_caps.items())
    ]
    universe = make_dataframe(
        spark,
        UNIVERSE,
        [{"ticker": ticker, "index_name": "x"} for ticker in market_caps],
    )
    weights = compute_capped_weights(
        universe, make_dataframe(spark, HISTORY, history), limit=0.3
    )
    expected = [("A", 0.3), ("B", 0.3), ("C", 0.2), ("D", 0.1), ("E", 0.1)]
    assert_rows_equal(weights.select("ticker", "capped_weight"), expected)
