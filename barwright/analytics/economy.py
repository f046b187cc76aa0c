"""Economic indicators and their relationship to returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    regexp_replace,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from barwright.analytics.prices import compute_monthly_returns, with_security_attributes
from barwright.functions.days import month_start, value_at_month_offset
from barwright.functions.numbers import correlation, relative_change, varies
from barwright.operators.ordering import OrderedGroups
from barwright.operators.skew import salted_join
from barwright.runtime.sizing import materialize_for_reuse

POLICY_RATE = "POLICY_RATE"
LONG_YIELD = "LONG_YIELD"
JOBLESS_RATE = "JOBLESS_RATE"
PRICE_INDEX = "PRICE_INDEX"
NATIONAL_SERIES = (POLICY_RATE, LONG_YIELD, JOBLESS_RATE, PRICE_INDEX)

MIN_MONTHS = 12
HIGH_INFLATION_RATIO = 1.03

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_REGION_SUFFIX_PATTERN = r"_R[0-9]+\z"


def has_numeric_reading() -> Column:
    """Check whether `reading` is a plain decimal rather than a placeholder such as `.` or `n/a`."""
    return col("reading").rlike(_DECIMAL_PATTERN)


def parse_numeric_readings(observations: DataFrame) -> DataFrame:
    """Keep observations with a numeric `reading` and cast it to double."""
    numeric_observations = observations.filter(has_numeric_reading())
    return numeric_observations.withColumn("reading", col("reading").try_cast("double"))


def latest_readings(releases: DataFrame) -> DataFrame:
    """Return the latest revision and the initial reading for each series and month.

    `releases` must be unique on `obs_id`.
    """
    release_order = struct("released_on", "obs_id")
    return (
        parse_numeric_readings(releases)
        .groupBy("series_code", "obs_date")
        .agg(
            max_by("reading", release_order).alias("reading"),
            F.max("released_on").alias("released_on"),
            min_by("reading", release_order).alias("first_reading"),
            count("*").alias("releases"),
        )
    )


def get_monthly_levels(
    observations: DataFrame, series_codes: Sequence[str]
) -> DataFrame:
    """Return the latest `level` per month for each of the given series.

    The result has at most twelve rows per series and year, so it is safe to broadcast.
    """
    return _levels(observations.filter(col("series_code").isin(*series_codes)))


def build_indicator_dashboard(observations: DataFrame) -> DataFrame:
    """Return each series' monthly `level` with its month-over-month and year-over-year changes.

    Missing months are not filled. A code such as `JOBLESS_RATE_R007` is a regional series whose
    `indicator` is the code without the suffix. Regional rows also get `national_gap`, the
    difference from the national series, and a rank by descending level.
    """
    levels = materialize_for_reuse(_levels(observations))
    changes = levels.select(
        "series_code",
        "month",
        regexp_replace("series_code", _REGION_SUFFIX_PATTERN, "").alias("indicator"),
        "level",
        (col("level") - value_at_month_offset("level", -1, "series_code")).alias(
            "month_change"
        ),
        (col("level") - value_at_month_offset("level", -12, "series_code")).alias(
            "year_change"
        ),
    )
    regions = changes.filter("indicator != series_code").withColumn(
        "depth", 0 - col("level")
    )
    by_level_desc = OrderedGroups(("indicator", "month"), ("depth",))
    ranked_regions = by_level_desc.rank_with_ties(regions, "series_code")
    national_levels = levels.toDF("indicator", "month", "national_level")
    regional_metrics = salted_join(
        ranked_regions, national_levels, ["indicator", "month"], "left"
    ).selectExpr(
        *changes.columns,
        "level - national_level AS national_gap",
        "position AS region_rank"
    )
    return regional_metrics.unionByName(
        changes.filter("indicator = series_code"), allowMissingColumns=True
    )


def _levels(observations: DataFrame) -> DataFrame:
    latest_level = max_by("reading", struct("obs_date", "released_on", "obs_id")).alias(
        "level"
    )
    return (
        parse_numeric_readings(observations)
        .groupBy("series_code", month_start("obs_date"))
        .agg(latest_level)
    )


def get_readings_as_of(
    observations: DataFrame, dates: DataFrame, series_codes: Sequence[str]
) -> DataFrame:
    """Return each given series' latest released `reading` as of each distinct `date` in `dates`.

    A late revision to an earlier month does not override a more recent month's reading.
    """
    release = struct("obs_date", "released_on", "obs_id", "reading")
    releases = (
        parse_numeric_readings(
            observations.filter(col("series_code").isin(*series_codes))
        )
        .groupBy("series_code", col("released_on").alias("date"))
        .agg(F.max(release).alias("release"))
    )
    exploded_codes = explode(array(*map(lit, series_codes)))
    date_spine = (
        dates.select("date").distinct().withColumn("series_code", exploded_codes)
    )
    latest_release = F.max("release").over(
        Window.partitionBy("series_code").orderBy("date")
    )
    return (
        releases.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("reading", latest_release["reading"])
        .filter("release IS NULL AND reading IS NOT NULL")
        .select("series_code", "date", "reading")
    )


def compute_indicator_correlations(
    prices: DataFrame,
    observations: DataFrame,
    series_codes: Sequence[str] = NATIONAL_SERIES,
) -> DataFrame:
    """Compute the correlation and slope of monthly returns on monthly changes per ticker and series."""
    change = F.round(col("level") - _lagged_level(1), 6)
    changes = (
        get_monthly_levels(observations, series_codes)
        .withColumn("change", change)
        .dropna()
    )
    return (
        compute_monthly_returns(prices)
        .join(broadcast(changes), "month")
        .groupBy("ticker", "series_code")
        .agg(
            count("*").alias("n_months"),
            correlation("monthly_return", "change").alias("correlation"),
            when(varies("change"), regr_slope("monthly_return", "change")).alias(
                "slope"
            ),
        )
        .filter(col("n_months") >= MIN_MONTHS)
    )


def compute_real_returns(prices: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute nominal and real monthly returns. Missing price index levels are not filled."""
    level = col("level")
    prev_level = _lagged_level(1)
    inflation = when((level > 0) & (prev_level > 0), relative_change(level, prev_level))
    monthly_inflation = get_monthly_levels(observations, [PRICE_INDEX]).withColumn(
        "inflation", inflation
    )
    return (
        compute_monthly_returns(prices)
        .join(broadcast(monthly_inflation), "month", "left")
        .selectExpr(
            "ticker",
            "month",
            "monthly_return AS nominal_return",
            "inflation",
            "try_divide(1 + monthly_return, 1 + inflation) - 1 AS real_return",
        )
    )


def classify_economic_regimes(observations: DataFrame) -> DataFrame:
    """Classify months by the three-month policy rate change and year-over-year inflation."""
    level = col("level")
    rate_regime = (
        when(level > _lagged_level(3), "rising")
        .when(level < _lagged_level(3), "falling")
        .when(level == _lagged_level(3), "flat")
    )
    threshold = _lagged_level(12) * HIGH_INFLATION_RATIO
    inflation_regime = when(level > threshold, "high").when(level <= threshold, "low")
    policy_rates = get_monthly_levels(observations, [POLICY_RATE])
    price_index = get_monthly_levels(observations, [PRICE_INDEX])
    return (
        policy_rates.select("month", rate_regime.alias("rate_regime"))
        .join(
            price_index.select("month", inflation_regime.alias("inflation_regime")),
            "month",
        )
        .dropna()
    )


def summarize_returns_by_regime(
    prices: DataFrame, observations: DataFrame, securities: DataFrame
) -> DataFrame:
    """Summarize monthly returns by asset class, rate regime and inflation regime."""
    return (
        with_security_attributes(
            compute_monthly_returns(prices), securities, "asset_class"
        )
        .join(broadcast(classify_economic_regimes(observations)), "month")
        .groupBy("asset_class", "rate_regime", "inflation_regime")
        .agg(
            count("*").alias("n_returns"),
            avg("monthly_return").alias("mean_return"),
            stddev_samp("monthly_return").alias("return_stddev"),
            expr("count_if(monthly_return > 0) / count(*) AS positive_share"),
        )
    )


def _lagged_level(months: int) -> Column:
    """Return the series' level exactly `months` calendar months earlier, or null if missing."""
    month_window = Window.partitionBy("series_code").orderBy(
        expr("year(month) * 12 + month(month)")
    )
    return F.max("level").over(month_window.rangeBetween(-months, -months))
