"""Financial formulas for screening. Amounts are in millions, with no currency conversion."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharesift.settings import DEFAULT_SCREEN


def enterprise_value(market_cap: Column, liabilities: Column, cash: Column) -> Column:
    """Compute enterprise value as market cap plus total liabilities (not just debt) minus cash."""
    return market_cap + liabilities - cash


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0.

    Divide before multiplying: the reverse order changes floating-point rounding, which affects ties.
    """
    return F.try_divide(numerator, denominator) * 100


def earnings_yield(profit: Column, ev: Column, on_zero: str = "null") -> Column:
    """Return operating profit as a percentage of enterprise value (EV).

    A zero EV returns null. With ``on_zero="infinity"`` it returns infinity with the sign of the
    profit, matching legacy reports, so the company ranks either first or last.
    """
    result = percent_of(profit, ev)
    if on_zero == "infinity":
        return F.when((ev == 0) & (profit != 0), F.signum(profit) * math.inf).otherwise(
            result
        )
    return result


def total(*terms: Column | str) -> Column:
    """Sum columns, such as ranks, from left to right; null if any input is null."""
    return reduce(
        operator.add, (F.col(term) if isinstance(term, str) else term for term in terms)
    )


def analyst_score(
    counts: Sequence[Column], weights: Sequence[int] = DEFAULT_SCREEN.analyst_weights
) -> Column:
    """Return the weighted sum of rating counts (ordered buy to sell), not normalized by analyst count."""
    return total(
        *(count * weight for count, weight in zip(counts, weights, strict=True))
    )


def recorded_score(
    counts: Sequence[Column], weights: Sequence[int] = DEFAULT_SCREEN.analyst_weights
) -> Column:
    """Reproduce the legacy report score, where counts stored as strings were repeated and concatenated.

    Counts 12, 0, 4, 1, 1 produce ``121212004``. A negative weight contributes an empty string, but
    a null count still makes the score null. Scores are ranked lexicographically.
    """
    pairs = zip(counts, weights, strict=True)
    return F.concat(
        *(F.repeat(count.cast("string"), max(weight, 0)) for count, weight in pairs)
    )
