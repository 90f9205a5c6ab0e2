"""Registry of entry points and the reference SQL that defines their expected output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

MODULES = (
    "plans.collect",
    "plans.publish",
    "plans.refresh",
    "plans.backfill",
    "plans.maintain",
    "plans.imports",
    "plans.database",
    "pages.queries",
    "screens.queries",
    "history.queries",
    "quality.queries",
    "research.queries",
    "models.queries",
    "streaming.collectors",
    "streaming.screen",
    "streaming.crawl",
    "streaming.consensus",
    "steps.pages",
    "steps.tables",
    "steps.scoring",
)
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover all functions that take ``(spark, data_dir, settings)``, keyed by name in module order."""
    return {
        name: function
        for module in (import_module(f"sharesift.{name}") for name in MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_reference_sql(name: str) -> str:
    """Build a DuckDB query over the input tables that returns the same rows as the named entry point.

    SQL files declare dependencies with a ``-- uses: a, b`` line; these are included as CTEs.
    """
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = sql_files()[cte_name].read_text(encoding="utf-8")
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
