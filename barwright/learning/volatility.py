"""Forecast each security's volatility one month ahead."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    sqrt,
    stddev_samp,
)

from barwright.analytics.prices import compute_bar_returns, ticker_window
from barwright.functions.days import month_start
from barwright.functions.numbers import annualize, is_finite
from barwright.runtime.scratch import materialize

log = logging.getLogger(__name__)

MIN_MONTHLY_RETURNS = 10
FEATURES = (
    "last_month",
    "last_typical_move",
    "quarter_typical_move",
    "year_typical_move",
)

# Keeps the logarithm finite for funds whose price never moves.
VOLATILITY_FLOOR = 0.01

# Small ridge penalty, because the features are highly collinear.
REGULARIZATION = 0.001


@dataclass(frozen=True)
class BacktestResult:
    """Test-set `forecasts`, the fitted `model` (None without training data) and error metrics."""

    forecasts: DataFrame
    model: LinearRegressionModel | None
    errors: dict[str, float | None]


def backtest_volatility(
    prices: DataFrame, test_start: date, model_path: str
) -> BacktestResult:
    """Train on the months before `test_start`, save the model and evaluate it on the rest.

    The model is a heterogeneous autoregression (Corsi, 2009) on log volatility, pooled across all
    securities. The `baseline` is the previous month's volatility, which is also the fallback
    forecast when there is no training data.
    """
    examples = materialize(build_volatility_examples(prices))
    train_set = examples.filter(col("month") < test_start)
    test_set = examples.filter(col("month") >= test_start)
    if train_set.isEmpty():
        model = None
        forecasts = test_set.withColumn("predicted", col("baseline"))
    else:
        regression = LinearRegression(
            regParam=REGULARIZATION, solver="normal", standardization=False
        )
        model = regression.fit(
            _assemble_features(train_set).withColumn(
                "label", _log_volatility(col("actual"))
            )
        )
        model.save(model_path)
        forecasts = predict_volatility(model, test_set)
    errors = forecasts.selectExpr(
        "avg(abs(predicted - actual)) AS model_mae",
        "avg(abs(baseline - actual)) AS baseline_mae",
        "avg(pow(predicted - actual, 2)) AS model_mse",
        "avg(pow(baseline - actual, 2)) AS baseline_mse",
    ).first()
    log.info("Test errors from %s on: %s", test_start, errors.asDict())
    columns = ("ticker", "month", "actual", "baseline", "predicted")
    return BacktestResult(forecasts.select(*columns), model, errors.asDict())


def build_volatility_examples(prices: DataFrame) -> DataFrame:
    """Build monthly examples with the `actual` volatility and lagged features.

    A month is included only if both it and the previous month have a volatility. Three features use
    the mean square root of absolute returns, which is robust to a single bad price.
    """
    typical_move = F.pow(avg(sqrt(F.abs("daily_return"))), 2)
    monthly_stats = (
        compute_bar_returns(prices)
        .groupBy("ticker", month_start("date"))
        .agg(
            count("*").alias("n_returns"),
            annualize(stddev_samp("daily_return")).alias("actual"),
            _log_volatility(annualize(typical_move)).alias("typical_move"),
        )
        .filter((col("n_returns") >= MIN_MONTHLY_RETURNS) & is_finite("actual"))
    )
    window = ticker_window("month")
    return monthly_stats.select(
        "ticker",
        "month",
        "actual",
        lag("actual").over(window).alias("baseline"),
        lag("month").over(window).alias("baseline_month"),
        _log_volatility(lag("actual").over(window)).alias("last_month"),
        lag("typical_move").over(window).alias("last_typical_move"),
        avg("typical_move")
        .over(window.rowsBetween(-3, -1))
        .alias("quarter_typical_move"),
        avg("typical_move")
        .over(window.rowsBetween(-12, -1))
        .alias("year_typical_move"),
    ).filter("add_months(baseline_month, 1) = month")


def predict_volatility(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the `predicted` volatility using a fitted or loaded model."""
    volatility = greatest(exp("prediction") - VOLATILITY_FLOOR, lit(0.0))
    scored = model.transform(_assemble_features(examples))
    return scored.select(*examples.columns, volatility.alias("predicted"))


def _assemble_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )


def _log_volatility(volatility: Column) -> Column:
    return F.log(volatility + VOLATILITY_FLOOR)
