"""Test that ML models satisfy their invariants and detect patterns injected into synthetic data."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, dayofmonth, spark_partition_id, when

from barwright.learning import anomalies
from barwright.learning.anomalies import score_bars
from barwright.learning.profiles import cluster_risk_profiles
from barwright.learning.regimes import detect_market_regimes
from barwright.learning.volatility import backtest_volatility
from barwright.queries.catalog import QUERIES
from barwright.queries.folder import DataFolder
from barwright.queries.learned import TEST_FROM
from barwright.queries.statements import statement
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import ROWS_PER_SORT_SETTING, SMALL_INPUT_SETTING
from tests.comparison import assert_tables_equal, connect
from tests.rows import (
    make_bar,
    make_date,
    make_price_history,
    make_prices_df,
    make_table_df,
    values,
)


def assert_valid_profiles(profiles):
    profiles_pdf = profiles.to_pandas().sort_values(["volatility", "ticker"])
    features = profiles_pdf[["mean_return", "volatility"]]
    points = ((features - features.mean()) / features.std()).fillna(0).to_numpy()
    labels = profiles_pdf["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    bands = np.array_split(points, 5)
    assert (
        assigned_sq_distances.sum()
        <= sum(((band - band.mean(axis=0)) ** 2).sum() for band in bands) + 1e-12
    )


def test_clusters_fit_at_least_as_well_as_volatility_bands(spark, market):
    profiles = QUERIES["cluster_securities"](spark, market).toArrow()
    expected = (
        connect(market).sql(statement("return_profile_features")).to_arrow_table()
    )
    assert_tables_equal(profiles.drop_columns("cluster"), expected)
    assert_valid_profiles(profiles)


def test_no_cluster_is_empty_when_most_securities_are_identical(spark):
    amplitudes = [0.001] * 30 + [0.01, 0.011, 0.02, 0.3]
    histories = (
        make_price_history(f"T{n}", [1, 1 + amplitude] * 35)
        for n, amplitude in enumerate(amplitudes)
    )
    prices = make_prices_df(spark, *(row for history in histories for row in history))
    assert_valid_profiles(cluster_risk_profiles(prices).toArrow())


@pytest.mark.parametrize("tickers", [5, 10])
def test_clustering_separates_extreme_outliers_of_different_magnitudes(spark, tickers):
    rng = np.random.default_rng(tickers)
    price_paths = np.cumprod(1 + rng.normal(0, 0.01, (tickers, 80)), axis=1) * 10
    price_paths[1] *= 50
    price_paths[:2, 40] = 0.000001
    prices = make_prices_df(
        spark,
        *(
            b
            for n, path in enumerate(price_paths)
            for b in make_price_history(f"T{n}", path)
        ),
    )
    assert_valid_profiles(cluster_risk_profiles(prices).toArrow())


def test_security_with_extreme_price_gets_its_own_cluster(spark):
    price_paths = {f"T{n}": [1, 1 + n / 100] * 35 for n in range(1, 9)} | {
        "ABSURD": [1] * 69 + [1e300]
    }
    prices = make_prices_df(
        spark,
        *(
            row
            for ticker, path in price_paths.items()
            for row in make_price_history(ticker, path)
        ),
    )
    labels = [
        label for _, label in values(cluster_risk_profiles(prices), "ticker", "cluster")
    ]
    assert labels[0] == 4 and set(labels[1:]) == {0, 1, 2, 3}


def test_forecast_beats_previous_month_baseline_on_holdout(
    spark, sample_market, tmp_path
):
    model_path = str(tmp_path / "model")
    backtest = backtest_volatility(
        DataFolder(spark, sample_market).prices, TEST_FROM, model_path
    )
    forecasts = backtest.forecasts.toArrow()
    expected = (
        connect(sample_market).sql(statement("held_out_volatilities")).to_arrow_table()
    )
    assert_tables_equal(forecasts.drop_columns("predicted"), expected)
    abs_errors = np.abs(
        forecasts["predicted"].to_numpy() - forecasts["actual"].to_numpy()
    )
    assert backtest.errors["model_mae"] == pytest.approx(abs_errors.mean())
    assert backtest.errors["model_mae"] < 0.9 * backtest.errors["baseline_mae"]
    assert backtest.errors["model_mse"] < backtest.errors["baseline_mse"]
    assert (
        LinearRegressionModel.load(model_path).coefficients
        == backtest.model.coefficients
    )


def test_forecast_has_no_lookahead_bias(spark, odd_market, tmp_path):
    prices = DataFolder(spark, odd_market).prices
    shock_month = date(2022, 8, 1)
    shock = when(col("date") >= shock_month, dayofmonth("date")).otherwise(1)
    shocked_prices = prices.withColumn("adj_close", col("adj_close") * shock)
    predictions = []
    for name, bars in {"plain": prices, "shocked": shocked_prices}.items():
        forecasts = backtest_volatility(bars, TEST_FROM, str(tmp_path / name)).forecasts
        rows = values(
            forecasts.where(col("month") <= shock_month), "ticker", "month", "predicted"
        )
        predictions.append(np.array([row[2] for row in rows]))
    assert np.isfinite(predictions[0]).all() and predictions[0].min() >= 0
    np.testing.assert_allclose(*predictions, atol=1e-9)


def test_forecast_falls_back_to_baseline_without_training_data(
    spark, odd_market, tmp_path
):
    prices = DataFolder(spark, odd_market).prices
    forecasts = backtest_volatility(
        prices, date(2000, 1, 1), str(tmp_path / "model")
    ).forecasts
    assert values(forecasts, "predicted") == values(forecasts, "baseline") != []


def test_regime_model_detects_injected_stress_without_indicators(spark):
    rng = np.random.default_rng(8)
    is_stressed = np.repeat([False, True, False, True, False], [80, 30, 100, 50, 60])
    market_returns = rng.normal(0, np.where(is_stressed, 0.02, 0.006))
    price_paths = (
        np.cumprod(1 + market_returns + rng.normal(0, 0.006, len(market_returns)))
        for _ in range(12)
    )
    prices = make_prices_df(
        spark,
        *(
            b
            for n, path in enumerate(price_paths)
            for b in make_price_history(f"T{n}", path)
        ),
    )
    regimes = detect_market_regimes(
        prices, make_table_df(spark, "econ_observations", [])
    )
    predicted = np.array(
        [regime == "stressed" for _, regime in values(regimes, "date", "regime")]
    )
    assert (predicted == is_stressed).mean() >= 0.95


def test_indicator_improves_regime_accuracy_when_price_signal_is_weak(spark):
    is_stressed = np.tile(np.repeat([False, True], [25, 15]), 15)
    market_returns = np.random.default_rng(12).normal(
        0, np.where(is_stressed, 0.012, 0.006)
    )
    prices = make_prices_df(
        spark, *make_price_history("A", np.cumprod(1 + market_returns))
    )
    releases = [
        dict(
            obs_id=n,
            series_code="POLICY_RATE",
            obs_date=make_date(n),
            released_on=make_date(n),
            reading=f"{flag:d}",
        )
        for n, flag in enumerate(is_stressed.tolist())
    ]

    def compute_accuracy(observations: list[dict]) -> float:
        regimes = values(
            detect_market_regimes(
                prices, make_table_df(spark, "econ_observations", observations)
            )
        )
        return np.mean([row[1] == "stressed" for row in regimes] == is_stressed)

    assert compute_accuracy(releases) >= max(0.9, compute_accuracy([]) + 0.1)


def test_every_trading_day_is_assigned_a_regime(spark, market):
    regimes_pdf = QUERIES["learn_market_regimes"](spark, market).toArrow().to_pandas()
    expected = connect(market).sql(
        "SELECT DISTINCT date FROM raw_market_prices ORDER BY 1"
    )
    assert [(day,) for day in regimes_pdf.date] == expected.fetchall()
    assert regimes_pdf.stress_probability.between(0, 1).all()
    turbulence = regimes_pdf.groupby("regime").turbulence.mean()
    assert turbulence["stressed"] > turbulence["calm"]


def test_flags_injected_anomalies_but_not_reported_split(spark):
    rng = np.random.default_rng(9)
    market_returns = rng.normal(0, 0.01, 200)
    bars = {
        (ticker, n): make_bar(ticker, n, close, volume=int(rng.integers(800, 1200)))
        for ticker in "ABCDEF"
        for n, close in enumerate(
            50 * np.cumprod(1 + market_returns + rng.normal(0, 0.004, 200))
        )
    }
    # Inject errors: a misplaced decimal point, a volume in the wrong unit and a spike in the high.
    bars["A", 50] = make_bar("A", 50, bars["A", 50]["close"] * 10, volume=1000)
    bars["B", 80]["volume"] *= 1000
    bars["C", 120]["high"] *= 2
    # Two stock splits, of which only the second is reported as a corporate action.
    for ticker, n in ((ticker, n) for ticker in "DE" for n in range(150)):
        close = bars[ticker, n]["close"]
        bars[ticker, n] = make_bar(ticker, n, 2 * close, adj_close=close, volume=500)
    split = {
        "ticker": "E",
        "ex_date": make_date(150),
        "action_type": "split",
        "amount": 2,
    }
    scores = score_bars(
        make_prices_df(spark, *bars.values(), make_bar("F", 200, low=-1.0)),
        make_table_df(
            spark, "securities", [{"ticker": t, "peer_group_id": 1} for t in "ABCDE"]
        ),
        make_table_df(spark, "corporate_actions", [{"action_id": 1, **split}]),
    )
    assert scores.where("score >= 0").count() == len(bars)
    flagged = values(scores.where("is_anomaly"), "ticker", "date")
    assert flagged == [
        (t, make_date(n)) for t, n in zip("ABCD", (50, 80, 120, 150), strict=True)
    ]


def test_flags_stale_prices_but_not_constant_price_fund(spark):
    closes = 50 * np.cumprod(1 + np.random.default_rng(11).normal(0, 0.01, 200))
    # Inject a five-bar run of stale prices and one coincidentally repeated close.
    closes[100:105], closes[151] = closes[100], closes[150]
    prices = make_prices_df(
        spark, *make_price_history("A", closes), *make_price_history("CASH", [1] * 200)
    )
    scores = score_bars(
        prices,
        *(
            make_table_df(spark, name, [])
            for name in ("securities", "corporate_actions")
        ),
    )
    flagged = values(scores.where("is_anomaly"), "ticker", "date", "reason")
    assert flagged == [("A", make_date(n), "standstill") for n in range(101, 105)]


def generate_random_market(spark, num_tickers: int, days: int):
    """Return synthetic prices, securities in peer groups of five, and empty corporate actions."""
    price_paths = 50 * np.cumprod(
        1 + np.random.default_rng(13).normal(0, 0.01, (num_tickers, days)), axis=1
    )
    securities = [
        {"ticker": f"T{n}", "peer_group_id": n // 5} for n in range(num_tickers)
    ]
    return (
        make_prices_df(
            spark,
            *(
                b
                for n, path in enumerate(price_paths)
                for b in make_price_history(f"T{n}", path)
            ),
        ),
        make_table_df(spark, "securities", securities),
        make_table_df(spark, "corporate_actions", []),
    )


@pytest.mark.parametrize(("tickers", "threshold"), [(150, "10m"), (300, "-1")])
def test_scoring_partition_size_stays_bounded_as_input_grows(
    spark, set_conf, monkeypatch, tickers, threshold
):
    tables = generate_random_market(spark, tickers, days=10)
    expected = score_bars(*tables).toArrow()
    partition_sizes = []

    def materialize_and_record_sizes(df):
        materialized = materialize(df.withColumn("task", spark_partition_id()))
        partition_sizes.extend(
            size for _, size in values(materialized.groupBy("task").count())
        )
        return materialized.drop("task")

    monkeypatch.setattr(anomalies, "materialize", materialize_and_record_sizes)
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    set_conf(SMALL_INPUT_SETTING, 1)
    set_conf(ROWS_PER_SORT_SETTING, 200)
    assert_tables_equal(score_bars(*tables).toArrow(), expected)
    assert expected.num_rows == tickers * 10 and max(partition_sizes) <= 400


def test_anomaly_scores_are_finite_on_edge_case_rows(spark, odd_market):
    scores_pdf = QUERIES["score_bar_anomalies"](spark, odd_market).toArrow().to_pandas()
    assert (
        np.isfinite(scores_pdf.score).all()
        and not scores_pdf.duplicated(["ticker", "date"]).any()
    )
