"""Job configuration, including source site layout and screen scoring parameters."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

PAGE_KINDS = ("members", "figures", "company", "ratings")


@dataclass(frozen=True)
class SiteConfig:
    """URL templates, with ``{}`` for the index code or ticker, and zero-based HTML table positions."""

    members_url: str = "https://market.example/members/{}"
    figures_url: str = "https://market.example/figures/{}"
    company_url: str = "https://market.example/company/{}"
    ratings_url: str = "https://research.example/ratings/{}"
    list_table: int = 1
    profile_table: int = 2
    key_figures_table: int = 3
    ratings_table: int = 8
    statement_table: int = 9

    def __post_init__(self) -> None:
        for kind in PAGE_KINDS:
            if self.template(kind).count("{}") != 1:
                raise ValueError(f"{kind}_url must hold exactly one '{{}}'")

    def template(self, kind: str) -> str:
        """Return the URL template for one of ``PAGE_KINDS``."""
        return getattr(self, f"{kind}_url")


@dataclass(frozen=True)
class ScreenConfig:
    """Parameters of the two-stage screen.

    ``analyst_weights`` are ordered from buy to sell. ``scoring="recorded"`` and ``on_zero="infinity"``
    reproduce legacy reports; see ``recorded_score`` and ``earnings_yield`` in ``functions.finance``.
    """

    size: int = 30
    analyst_weights: tuple[int, ...] = (3, 2, 1, -1, -4)
    scoring: str = "weighted"
    on_zero: str = "null"

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("size must be at least 1")
        if len(self.analyst_weights) != 5:
            raise ValueError("analyst_weights needs five weights, from buy to sell")
        if self.scoring not in ("weighted", "recorded"):
            raise ValueError("scoring must be 'weighted' or 'recorded'")
        if self.on_zero not in ("null", "infinity"):
            raise ValueError("on_zero must be 'null' or 'infinity'")


@dataclass(frozen=True)
class DatabaseConfig:
    """SQL database settings. ``options`` are passed to Spark's JDBC source and may contain credentials.

    If ``holds_tables`` is set, jobs store the universe, statements and both history tables in the
    database instead of the store directory. ``old_tables`` maps stored tables to their legacy names,
    and ``split_columns`` maps each legacy name to an integer column used to partition the JDBC read.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    old_tables: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    holds_tables: bool = False
    batch_size: int = 50
    statement_batch_size: int = 20
    connections: int = 8


DEFAULT_SITE = SiteConfig()
DEFAULT_SCREEN = ScreenConfig()


@dataclass(frozen=True)
class Settings:
    """Top-level job settings.

    Without a ``store``, a job is a trial run that writes to a new directory under
    ``spark.checkpoint.dir``. Rerunning a job with the same ``run_id`` resumes it.
    ``files_per_batch`` limits the number of input files per streaming micro-batch.
    """

    store: str | None = None
    run_id: str | None = None
    files_per_batch: int | None = None
    site: SiteConfig = DEFAULT_SITE
    screen: ScreenConfig = DEFAULT_SCREEN
    database: DatabaseConfig | None = None

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file, where ``site``, ``screen`` and ``database`` are sections."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for section, config_cls in (
            ("site", SiteConfig),
            ("screen", ScreenConfig),
            ("database", DatabaseConfig),
        ):
            if section in values:
                values[section] = config_cls(**values[section])
        return cls(**values)


DEFAULT_SETTINGS = Settings()
