"""Detect anomalies in stored bars that pass all data quality rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from barwright.analytics.corporate_actions import with_actions_since_prev_date
from barwright.analytics.prices import (
    ticker_window,
    cumulative_window,
    unbounded_window,
)
from barwright.functions.numbers import clip, is_finite
from barwright.operators.rules import QUALITY_RULES, first_failed_rule
from barwright.operators.skew import lookup_join, salted_join
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import choose_sort_task_count

# Anomaly signals and the minimum spread used to standardize each one.
# Without a floor, the smallest tick in a constant-price fund would be flagged as an anomaly.
SPREAD_FLOORS = {
    "move": 0.002,
    "spike": 0.002,
    "opening_gap": 0.004,
    "day_range": 0.004,
    "log_volume": 0.3,
    "adjustment": 0.004,
}

# Signals measured against the previous bar, which could flag a valid bar that follows a bad one.
STEP_SIGNALS = ("move", "opening_gap", "adjustment")

# A ticker's own history outweighs its peers' once it has this many bars.
PEER_WEIGHT = 30

# Peer returns are clipped to this limit so that one bad price does not distort the whole group.
PEER_RETURN_LIMIT = 0.1
ANOMALY_THRESHOLD = 10.0

# Interdecile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_bars(
    prices: DataFrame, securities: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return a `score`, the top signal as `reason`, and `is_anomaly` for each valid bar.

    The score is the bar's largest absolute robust z-score against its security's baseline. Spreads
    for short histories are shrunk towards those of the peer group. The signals are:

    - move: the adjusted return in excess of the same-day peer return
    - spike: the part of the move that reverses on the next bar
    - opening_gap: the change from previous close to open not explained by a split or dividend
    - day_range: the high-low range
    - log_volume: the log of the day's traded value
    - adjustment: a change in the adjusted-to-raw close ratio not explained by a split or dividend
    - standstill: the length of the bar's run of repeated closes, weighted by how rare repeats are

    Step signals are also measured from two bars back, and the smaller deviation is used. This
    avoids flagging the bar that reverts from a bad price.

    Shuffle partition counts scale with the number of bars, so partition size stays bounded.
    """
    tasks = choose_sort_task_count(prices)
    peer_groups = securities.select("ticker", "peer_group_id")
    is_valid = (
        first_failed_rule(QUALITY_RULES).isNull()
        & is_finite("high")
        & is_finite("adj_close")
    )
    bars = lookup_join(prices.filter(is_valid), peer_groups, ["ticker"], "left", tasks)
    bars_by_ticker = _with_peer_returns(bars, tasks).repartition(tasks, "ticker")
    signals = materialize(_with_summary(_compute_signals(bars_by_ticker, actions)))

    def compute_z_score(name: str) -> Column:
        one_bar_deviation, two_bar_deviation = (
            F.abs(col(n) - col(f"{name}_center")) for n in (name, f"bridged_{name}")
        )
        return (
            least(one_bar_deviation, two_bar_deviation)
            if name in STEP_SIGNALS
            else one_bar_deviation
        ) / col(f"{name}_spread")

    # Return tails decay like exp(-score), so score repeated closes by negative log-probability.
    scores = [
        *map(compute_z_score, SPREAD_FLOORS),
        col("standstill") * col("standstill_surprise"),
    ]
    reasons = (*SPREAD_FLOORS, "standstill")
    top_signal = greatest(
        *(
            struct(score.alias("score"), lit(reason).alias("reason"))
            for score, reason in zip(scores, reasons, strict=True)
        )
    )
    return (
        lookup_join(signals, fit_signal_baselines(signals), ["ticker"], tasks=tasks)
        .select("ticker", "date", top_signal.alias("worst"))
        .select("ticker", "date", "worst.*")
        .withColumn("is_anomaly", col("score") >= ANOMALY_THRESHOLD)
    )


def fit_signal_baselines(signals: DataFrame) -> DataFrame:
    """Estimate each signal's median and spread per ticker."""
    spreads = {
        n: (col(n)[2] - col(n)[0]) / _NORMAL_INTERDECILE_RANGE for n in SPREAD_FLOORS
    }
    ticker_stats = materialize(
        signals.filter("summary IS NOT NULL").select(
            "ticker", "peer_group_id", "summary.*"
        )
    )
    peer_stats = ticker_stats.groupBy("peer_group_id").agg(
        *(
            percentile_approx(spread, 0.5).alias(f"peers_{n}")
            for n, spread in spreads.items()
        )
    )

    def shrink_spread(name: str) -> Column:
        peer_spread = coalesce(f"peers_{name}", spreads[name])
        ticker_weight = col("bars") / (col("bars") + PEER_WEIGHT)
        spread = ticker_weight * spreads[name] + (1 - ticker_weight) * peer_spread
        return greatest(spread, lit(SPREAD_FLOORS[name])).alias(f"{name}_spread")

    return lookup_join(ticker_stats, peer_stats, ["peer_group_id"], "left").select(
        "ticker",
        *(col(name)[1].alias(f"{name}_center") for name in SPREAD_FLOORS),
        *map(shrink_spread, SPREAD_FLOORS),
        expr("ln(bars / (still_bars + 1)) AS standstill_surprise"),
    )


def _with_summary(signals: DataFrame) -> DataFrame:
    """Add a `summary` of each ticker's bar counts and signal deciles to its first bar.

    A window computes quantile sketches one ticker at a time within the existing partitions, which
    avoids shuffling the sketches.
    """
    window = unbounded_window(ticker_window())
    # Spike is 0 for half of all bars, so estimate its scale from swing, which every bar has.
    source_columns = {
        name: "swing" if name == "spike" else name for name in SPREAD_FLOORS
    }
    aggregates = {
        "bars": count("*"),
        "still_bars": count_if(col("standstill") > 0),
        **{
            n: percentile_approx(source, [0.1, 0.5, 0.9], 100)
            for n, source in source_columns.items()
        },
    }
    summary = struct(*(agg.over(window).alias(n) for n, agg in aggregates.items()))
    is_first = row_number().over(ticker_window()) == 1
    return signals.withColumn("summary", when(is_first, summary)).drop("swing")


def _with_peer_returns(bars: DataFrame, tasks: int) -> DataFrame:
    """Add the sum and count of clipped returns for each bar's peer group and date."""
    join_keys = ["peer_group_id", "date"]
    daily_totals = (
        bars.repartition(tasks, "ticker")
        .select(*join_keys, clip(_log_return(), PEER_RETURN_LIMIT).alias("limited"))
        .repartition(tasks, *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.sum("limited").alias("group_total"), count("limited").alias("group_size")
        )
    )
    return salted_join(bars, daily_totals, join_keys, "left", tasks)


def _compute_signals(bars: DataFrame, actions: DataFrame) -> DataFrame:
    window = ticker_window()
    peer_total = col("group_total") - clip(col("own_return"), PEER_RETURN_LIMIT)
    bars = bars.withColumns(
        {
            **{f"prev_{name}": lag(name).over(window) for name in ("date", "close")},
            "own_return": _log_return(),
            "next_return": log(lead("adj_close").over(window) / col("adj_close")),
            "bar_no": row_number().over(window),
        }
    )
    change_bar_no = expr("if(close <=> prev_close, NULL, bar_no)")
    last_change = F.max(change_bar_no).over(cumulative_window(window))
    reverse_window = Window.partitionBy("ticker").orderBy(desc("date"))
    next_change = coalesce(
        F.min(change_bar_no).over(cumulative_window(reverse_window)),
        F.max("bar_no").over(reverse_window) + 1,
    )
    run_length = when(change_bar_no.isNull(), next_change - last_change - 1).otherwise(
        0
    )
    lag_columns = dict(
        zip(STEP_SIGNALS, ("move", "close_step", "adjustment"), strict=True)
    )

    def compute_two_bar_signal(name: str, lag_column: str) -> Column:
        scale = lit(1) if name == "adjustment" else col("patience")
        return col(name) + lag(col(lag_column) * scale).over(window) / scale

    return (
        with_actions_since_prev_date(bars.withColumn("standstill", run_length), actions)
        .withColumn("peer_return", try_divide(peer_total, col("group_size") - 1))
        .selectExpr(
            "*",
            "least(abs(own_return), abs(next_return)) AS lesser_step",
            "(prev_close - dividends) / split_factor AS fair_open",
            # Volatility scales with the square root of time; a long weekend still counts as one day.
            "sqrt(greatest(1, (datediff(date, prev_date) - 2) * 5 / 7)) AS patience",
        )
        .selectExpr(
            "ticker",
            "date",
            "peer_group_id",
            "(own_return - coalesce(peer_return, 0)) / patience AS move",
            "if(own_return * next_return < 0, lesser_step, 0) AS spike",
            "(own_return - next_return) / 2 AS swing",
            "ln(try_divide(open, fair_open)) / patience AS opening_gap",
            "ln(high / low) AS day_range",
            "ln(nullif(volume, 0) * close) AS log_volume",
            "own_return - ln(try_divide(close, fair_open)) AS adjustment",
            "ln(try_divide(close, fair_open)) / patience AS close_step",
            "standstill",
            "patience",
        )
        .withColumns(
            {
                f"bridged_{name}": compute_two_bar_signal(name, column)
                for name, column in lag_columns.items()
            }
        )
        .drop("close_step", "patience")
    )


def _log_return() -> Column:
    return log(col("adj_close") / lag("adj_close").over(ticker_window()))
