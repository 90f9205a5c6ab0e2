"""Linear models for return on capital employed (ROCE), fair value and next-month returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharesift.functions.finance import percent_of
from sharesift.functions.text import to_number
from sharesift.operators.correlation import rank_correlations, varies
from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize
from sharesift.operators.ranking import Ranking
from sharesift.operators.regression import (
    FOLDS,
    fit_out_of_fold_models,
    predict,
    assign_folds,
)
from sharesift.research.replay import MONTH_KEY

# ROCE values beyond this percentage come from tiny denominators and would distort the fit.
MAX_PLAUSIBLE_ROCE = 200
# Monthly returns are clipped to this limit for training, so that outliers do not distort the fit.
MAX_TRAINING_RETURN = 0.5
MIN_COMPANIES_PER_FIT = 10
# Two features are treated as collinear if one leaves less than this share of the other's variance unexplained.
MIN_RESIDUAL_VARIANCE = 1e-12


def impute_roce(companies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Estimate each company's ROCE from related ratios and use the estimates to fill missing values.

    Companies with a known ROCE get an out-of-fold estimate. The columns in ``keep`` are passed
    through.
    """
    proxies = {
        name: F.when(F.abs(ratio) <= MAX_PLAUSIBLE_ROCE, ratio)
        for name, ratio in _roce_proxies().items()
    }
    best_proxy = F.coalesce(*proxies)
    features = {name: F.coalesce(name, best_proxy, F.lit(0.0)) for name in proxies}
    features["has_no_proxy"] = best_proxy.isNull().cast("double")
    df = (
        companies.withColumns(proxies)
        .withColumns(features)
        .select("ticker", *keep, "roce_pct", *features)
    )
    df = assign_folds(df, "ticker", "roce_pct")
    train_df = df.withColumn("label", _clip(F.col("roce_pct"), MAX_PLAUSIBLE_ROCE))
    models = fit_out_of_fold_models(train_df, list(features), "label", "fold")
    return df.select(
        "ticker",
        *keep,
        "roce_pct",
        F.isnull("roce_pct").alias("imputed"),
        predict(models, list(features), F.col("fold")).alias("estimate_pct"),
    ).withColumn("filled_pct", F.coalesce("roce_pct", "estimate_pct"))


def compute_imputation_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the median absolute error of ``impute_roce`` and of a median baseline."""
    actual = F.col("roce_pct")
    median = estimates.agg(F.percentile_approx(actual, 0.5)).scalar()
    errors = estimates.select(
        F.abs(actual - F.col("estimate_pct")).alias("model"),
        F.abs(actual - median).alias("baseline"),
    )
    return errors.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in errors.columns)
    )


def estimate_fair_values(companies: DataFrame) -> DataFrame:
    """Compare each company's enterprise value with the fair value implied by its profit and quality.

    Log enterprise value is regressed on log operating profit and ROCE within each sector. Sectors
    that are too small or have no unique solution fall back to the market-wide fit.
    """
    profit = F.col("operating_profit")
    enterprise_value = F.col("enterprise_value")
    df = materialize(
        companies.where(
            (profit > 0) & (enterprise_value > 0) & F.isnotnull("roce_pct")
        ).select(
            "ticker",
            "sector",
            enterprise_value,
            "roce_pct",
            F.ln(profit).alias("x"),
            F.ln(enterprise_value).alias("y"),
        )
    )
    coefficients = _fit_plane("x", "roce_pct", "y")
    sector_fits = (
        df.dropna(subset="sector").groupBy("sector").agg(coefficients.alias("own_fit"))
    )
    market_fit = df.agg(coefficients).scalar()
    log_fair_value = F.col("intercept") + F.col("profit_slope") * F.col("x")
    log_fair_value += F.col("roce_slope") * F.col("roce_pct")
    return (
        lookup_join(df, sector_fits, ["sector"], "left")
        .withColumn(
            "fit_scope", F.when(F.isnull("own_fit"), "market").otherwise("sector")
        )
        .withColumn("fit", F.coalesce("own_fit", market_fit))
        .where(F.isnotnull("fit"))
        .select(
            "ticker", "sector", "fit_scope", enterprise_value, "fit.*", "x", "roce_pct"
        )
        .withColumn("fair_value", F.exp(log_fair_value))
        .withColumn("value_ratio", F.try_divide(enterprise_value, "fair_value"))
        .drop("x", "roce_pct")
    )


def predict_returns(
    scores: Ranking, returns: DataFrame, test_months: int = 7
) -> DataFrame:
    """Fit value and quality weights on earlier months and predict returns for the last ``test_months``.

    Takes the outputs of ``replay.compute_monthly_scores`` and ``prices.compute_forward_returns``. The
    features are the two ranks divided by their month's company count, which avoids look-ahead bias.
    """
    features = {
        "value_share": F.col("value_rank") / F.col("with_value"),
        "quality_share": F.col("quality_rank") / F.col("with_quality"),
    }
    df = materialize(
        scores.count(with_value="value_rank", with_quality="quality_rank")
        .rows.dropna(subset="rank_sum")
        .withColumns(features)
        .join(returns, MONTH_KEY, "left")
        .select(*MONTH_KEY, "forward_return", "rank_sum", *features)
    )
    months = scores.rows.select("month_start").distinct().orderBy(F.desc("month_start"))
    is_test = F.col("month_start").isin(
        [month for (month,) in months.take(test_months)]
    )
    train_df = df.where(~is_test).withColumns(
        {"label": _clip(F.col("forward_return"), MAX_TRAINING_RETURN), "fold": F.lit(0)}
    )
    models = fit_out_of_fold_models(train_df, list(features), "label", "fold")
    predicted = predict(models, list(features), F.lit(FOLDS))
    return df.where(is_test).withColumn("predicted_return", predicted).drop(*features)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean monthly rank correlation with actual returns for the model and the baseline screen."""
    method_scores = predictions.select(
        *MONTH_KEY,
        "forward_return",
        F.col("predicted_return").alias("model"),
        (-F.col("rank_sum")).alias("first_stage_rank"),
    ).unpivot([*MONTH_KEY, "forward_return"], None, "method", "guess")
    monthly_correlations = rank_correlations(
        method_scores, ["method", "month_start"], "guess", "forward_return"
    )
    return monthly_correlations.groupBy("method").agg(
        F.avg("rank_correlation").alias("rank_correlation")
    )


def _roce_proxies() -> dict[str, Column]:
    """Return ratios correlated with ROCE, best proxy first."""
    profit = F.col("operating_profit")
    assets = to_number(F.col("total_assets"))
    capital_employed = assets - to_number(F.col("short_term_liabilities"))
    long_term_funds = to_number(F.col("total_equity")) + to_number(
        F.col("long_term_liabilities")
    )
    return_on_equity = percent_of(F.col("eps_p"), F.col("nav_p"))
    return {
        "on_capital_employed": percent_of(profit, capital_employed),
        "on_long_term_funds": percent_of(profit, long_term_funds),
        "pre_tax_on_capital": percent_of(
            to_number(F.col("pre_tax_profit")), capital_employed
        ),
        "on_equity_and_debt": F.try_divide(
            return_on_equity, 1 + F.col("debt_to_equity")
        ),
        "on_assets": percent_of(profit, assets),
        "on_equity": return_on_equity,
    }


def _clip(value: Column, limit: float) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _fit_plane(profit: str, roce: str, label: str) -> Column:
    """Fit a two-feature least-squares regression from a group's covariances; null if underdetermined."""
    covariance = F.covar_pop(profit, roce)
    determinant = F.var_pop(profit) * F.var_pop(roce) - covariance * covariance

    def compute_slope(feature: str, other: str) -> Column:
        numerator = (
            F.covar_pop(feature, label) * F.var_pop(other)
            - F.covar_pop(other, label) * covariance
        )
        return F.try_divide(numerator, determinant)

    profit_slope = compute_slope(profit, roce)
    roce_slope = compute_slope(roce, profit)
    intercept = F.avg(label) - profit_slope * F.avg(profit) - roce_slope * F.avg(roce)
    is_full_rank = determinant > MIN_RESIDUAL_VARIANCE * F.var_pop(profit) * F.var_pop(
        roce
    )
    return F.when(
        (F.count("*") >= MIN_COMPANIES_PER_FIT)
        & varies(profit)
        & varies(roce)
        & is_full_rank,
        F.struct(
            intercept.alias("intercept"),
            profit_slope.alias("profit_slope"),
            roce_slope.alias("roce_slope"),
        ),
    )
