"""Synthetic market data, deliberately corrupted in every way the input schemas allow.

Values are drawn from small pools, so ties, zeros and boundary cases are frequent. The data is
skewed: one hot ticker accounts for a third of all rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from sharesift import schemas
from tests.builders import (
    FILLER_TABLE,
    CrawlBuilder,
    html_table,
    html_page,
    write_inputs,
)

HOT = "HOT"
TICKERS = [
    HOT,
    "hot",
    "A&B",
    "BT.A",
    "JD.",
    "É1",
    "𝒳",
    "～",
    " pad",
    *(f"T{n}" for n in range(60)),
]
SECTORS = [None, "", "Risk Cover", "Freight", "freight", *["Machine Works"] * 4]
TEXTS = [
    None,
    "",
    " x ",
    'tab\t"quote" \\',
    "a\r\nb\rc\n",
    "0012",
    "#é’",
    "1,200.5 / 900",
    "5/5",
    "1/2/3",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -40.0, 0.5, 5000.0]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    "(12)",
    "3d",
    "1e3",
    "nan",
    " 7",
    "7\n",
    "1,23",
    "+1,200",
    "2.50",
    "-0",
    "٣",
]
EDGE_CASE_DATES = [
    None,
    "31 Feb 2023",
    "7 Mar 2022",
    "07 mar 2022",
    "2022-12-31",
    "02 Oct 2022",
]
# In some time zones, DST makes these local times nonexistent or ambiguous.
DST_TRANSITIONS = [datetime(2024, 3, 10, 2, 30), datetime(2023, 11, 5, 1, 30)]


def write_messy_market(output_dir: Path, seed: int = 0) -> str:
    """Write the input tables and return their directory."""
    generator = _RandomDataGenerator(seed)
    sources = [
        (7, "L1", "large"),
        (3, "M1", "mid"),
        (5, "S1", "small"),
        (9, "GONE", "mid"),
    ]
    return write_inputs(
        output_dir,
        index_sources=[
            dict(zip(schemas.TABLE_SCHEMAS["index_sources"].names, s)) for s in sources
        ],
        captured_pages=generator.crawl(),
        share_universe=[
            {
                "ticker": t,
                "name": generator.name(t),
                "index_name": generator.choice(["large"] * 5 + ["mid", "x"]),
            }
            for t in [HOT, *generator.sample(TICKERS[1:], 58), "UNSEEN"]
        ],
        fundamentals_history=generator.history(),
        yearly_statements=generator.statements(),
        rating_history=generator.ratings(),
        past_screens=generator.past_screens(),
    )


class _RandomDataGenerator(Random):
    def mostly(self, default, alternatives, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def ticker(self) -> str:
        return self.mostly(self.choice(TICKERS), [HOT], 1 / 3)

    def name(self, ticker: str) -> str | None:
        return self.mostly(
            f"{ticker} plc", [None, "", f"{self.choice(TICKERS)} plc"], 0.04
        )

    def stamp(self) -> datetime:
        weeks = self.choice([week for week in range(110) if not 30 <= week < 38])
        timestamp = datetime(2023, 1, 1) + timedelta(
            weeks=weeks, microseconds=self.choice([-1, 0, 0, 1])
        )
        return self.mostly(timestamp, DST_TRANSITIONS, 0.01)

    def number(self) -> str | None:
        return self.mostly(
            str(self.choice([-50, 0, 50, 100, 100, 150, 200])), EDGE_CASE_NUMBERS, 0.06
        )

    def history(self) -> list[dict]:
        rows = []
        for _ in range(2400):
            ticker = self.ticker()
            figures = {
                name: self.mostly(50.0 * self.randint(1, 8), EDGE_CASE_DOUBLES)
                for name in schemas.SNAPSHOT_FIGURES
            }
            text_fields = {
                "activity": self.choice(TEXTS),
                "week52_range": self.choice(TEXTS),
            }
            keys = {
                "ticker": ticker,
                "name": self.name(ticker),
                "sector": self.choice(SECTORS),
            }
            rows.append({"snapshot_ts": self.stamp(), **keys, **figures, **text_fields})
        rows += self.sample(rows, 100)
        return [
            {"seq": seq - 50, **row}
            for seq, row in enumerate(self.sample(rows, len(rows)))
        ]

    def statements(self) -> list[dict]:
        rows = []
        for ticker in [HOT, *self.sample(TICKERS[1:], 62), "GONE"]:
            num_periods = 150 if ticker == HOT else 5
            for position in self.sample(
                range(num_periods), num_periods - self.randint(0, 2)
            ):
                items = {name: self.number() for name in schemas.STATEMENT_ITEMS}
                rows.append(
                    {
                        "ticker": ticker,
                        "period_pos": position,
                        "fiscal_year": self.mostly(2024 - position, [None, 2020]),
                        "reporting_date": self.mostly(
                            f"01 Apr {2024 - position}", EDGE_CASE_DATES
                        ),
                        **self.mostly(items, [{}], 0.03),
                    }
                )
        return rows + self.sample(rows, 30)

    def ratings(self) -> list[dict]:
        consensus_values = [None, "buy", *schemas.RATING_COUNTS.values()]
        rows = [
            {
                "rating_id": rating_id,
                "ticker": self.ticker(),
                "fetched_at": self.stamp(),
                "consensus": self.choice(consensus_values),
                **{name: self.count() for name in schemas.RATING_COUNTS},
            }
            for rating_id in range(500)
        ]
        return rows + self.sample(rows, 40)

    def past_screens(self) -> list[dict]:
        def make_row(timestamp: datetime) -> dict:
            rank = self.mostly(self.randint(2, 20) / 2, [None, math.nan])
            figures = {"final_rank": rank, "roce_pct": self.choice(EDGE_CASE_DOUBLES)}
            return {
                "ticker": self.ticker(),
                "snapshot_ts": self.mostly(timestamp, [self.stamp()]),
                **figures,
            }

        def rank_sort_key(row: dict) -> tuple:
            return (
                row["final_rank"] if (row["final_rank"] or 0) > 0 else math.inf
            ), self.random()

        timestamps = [self.stamp() for _ in range(30)]
        runs = [
            [make_row(timestamp) for _ in range(self.choice([1, 3, 8, 60]))]
            for timestamp in timestamps
        ]
        runs += [run[self.mostly(0, [1], 0.3) :] for run in self.choices(runs, k=15)]
        rows = [
            row
            for run in self.sample(runs, len(runs))
            for row in sorted(run, key=rank_sort_key)
        ]
        return [{"row_id": 3 * index - 20, **row} for index, row in enumerate(rows)]

    def count(self) -> str | None:
        return self.mostly(
            str(self.randint(0, 12)), [None, "-", "007", "1234567890", "-1"], 0.03
        )

    def crawl(self) -> CrawlBuilder:
        crawl = CrawlBuilder()
        list_pages = [
            (kind, code)
            for kind in ("members", "figures")
            for code in ("L1", "M1", "S1", "X1")
        ]
        ticker_pages = [
            (self.choice(["company", "ratings"]), self.ticker()) for _ in range(520)
        ]
        for kind, key in list_pages * 8 + ticker_pages:
            html = getattr(self, f"{kind}_page")()
            html = self.mostly(
                html, [None, "", FILLER_TABLE + html, html[: html.rindex("<tr>")]]
            )
            delay = {
                "days": self.choice([0, 1, 6, 14, 15]),
                "hours": self.choice([0, 0, 3]),
                "seconds": self.choice([0, 0, 120, 240, 361]),
            }
            for _ in range(self.mostly(1, [2])):
                crawl.add(
                    kind, key, html, self.mostly(200, [None, 429, 503], 0.15), **delay
                )
        return crawl

    def table(self, rows: list[list], header: list = ()) -> str:
        """Render an HTML table with a conflicting duplicate row and some truncated or missing rows."""
        rows = [["" if cell is None else cell for cell in cells] for cells in rows]
        rows += [
            [cells[0], *["77"] * (len(cells) - 1)] for cells in self.sample(rows, 1)
        ]
        rows = [
            self.mostly(cells, [cells[:1], cells[:-1], ["n/a"]], 0.04) for cells in rows
        ]
        return html_table(
            rows, self.mostly(header, [(), header[:-1], header[:1]], 0.06)
        )

    def members_page(self) -> str:
        rows = [
            [self.name(t), self.mostly(t, ["", "N/A"])]
            for t in self.choices(TICKERS, k=45)
        ]
        return html_page({1: self.table(rows, ["Name", "Epic"])})

    def figures_page(self) -> str:
        header = [
            "Epic",
            "Name",
            *self.sample(list(schemas.LIST_FIGURES.values()), 3),
            "P/E  ratio",
        ]
        tickers = [HOT, *self.choices(TICKERS, k=30)]
        rows = [[t, self.name(t), *(self.number() for _ in range(4))] for t in tickers]
        return html_page({1: self.table(rows, header)})

    def company_page(self) -> str:
        profile = [
            ["Name", "x"],
            ["Sector", self.choice(SECTORS)],
            ["Activites", self.choice(TEXTS)],
        ]
        blocks = zip(
            schemas.LEFT_BLOCK.values(), schemas.RIGHT_BLOCK.values(), strict=True
        )
        figures = [
            [left, self.number(), self.mostly(right, [left]), self.number()]
            for left, right in blocks
        ]
        years = self.choices(range(2021, 2026), k=self.randint(1, 4))
        line_items = [
            [
                "Reporting date",
                *(self.mostly(f"01 Apr {year}", EDGE_CASE_DATES) for year in years),
            ]
        ]
        for label in schemas.STATEMENT_ITEMS.values():
            label_variant = self.mostly(
                label, [label.lower(), label.replace(" ", ""), "Leases"], 0.04
            )
            line_items.append([label_variant, *(self.number() for _ in years)])
        header = ["Figures", *(self.mostly(year, ["", f"{year}*"]) for year in years)]
        return html_page(
            {
                2: self.table(profile),
                3: self.table(figures),
                9: self.table(line_items, header),
            }
        )

    def ratings_page(self) -> str:
        rows = [
            [label, *(self.count() for _ in range(3))]
            for label in schemas.RATING_LINES.values()
        ]
        return html_page(
            {
                8: self.table(
                    rows, ["", *self.sample(list(schemas.RATING_PERIODS.values()), 3)]
                )
            }
        )
