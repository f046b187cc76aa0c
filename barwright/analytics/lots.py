"""Match sales to purchases using first-in, first-out (FIFO) lot accounting.

A holding's purchases cover consecutive ranges of cumulative share counts, as do its sales. A lot is
the overlap of two such ranges, so one sorted pass over the endpoints finds all lots without a range
join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, nvl2, struct, when

from barwright.analytics.holdings import deduplicate_trades, get_latest_prices
from barwright.functions.numbers import is_finite
from barwright.operators.ordering import OrderedGroups
from barwright.operators.skew import lookup_join
from barwright.runtime.sizing import materialize_for_reuse

_HOLDING_KEY = ("portfolio_id", "ticker")
_TRADES_BY_DATE = OrderedGroups(_HOLDING_KEY, ("trade_date", "trade_id"))
_TRADES_BY_LAST_SHARE_DESC = OrderedGroups(_HOLDING_KEY, ("countdown", "trade_id"))
_LOTS_BY_OPEN_TRADE = OrderedGroups(("open_trade_id",), ("last_share",))


def compute_lot_gains(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute lot gains, with one row per matched trade pair and one per trade with open shares.

    The earlier trade of a pair opens the lot, so overselling opens a short lot with a negative
    `quantity`. The `gain` of an open lot is marked to the ticker's latest valid price.
    """
    ledger = deduplicate_trades(trades.filter("quantity != 0"), "trade_date", "price")
    ranges = _TRADES_BY_DATE.apply(materialize_for_reuse(ledger), _with_last_share)
    lots = _TRADES_BY_LAST_SHARE_DESC.apply(
        materialize_for_reuse(ranges), _match_share_ranges
    )
    gain = col("quantity") * (col("exit_price") - col("open_price"))
    return (
        lookup_join(
            _LOTS_BY_OPEN_TRADE.rank(lots),
            get_latest_prices(prices),
            ["ticker"],
            "left",
        )
        .withColumn("exit_price", nvl2("close_trade_id", "close_price", "last_price"))
        .select(
            *_HOLDING_KEY,
            "open_trade_id",
            col("position").cast("int").alias("lot_no"),
            "close_trade_id",
            "quantity",
            "days_held",
            when(is_finite("open_price") & is_finite("exit_price"), gain).alias("gain"),
        )
    )


def _with_last_share(trades: DataFrame) -> DataFrame:
    """Add `last_share`, the running total of shares bought (for a purchase) or sold (for a sale)."""

    def add_offset(running_total: Column, offset: Column) -> Column:
        return running_total + coalesce(offset, lit(0))

    bought, sold = (
        expr(f"greatest({sign}CAST(quantity AS decimal(20)), 0)") for sign in "+-"
    )
    running_totals = _TRADES_BY_DATE.running(
        trades, F.sum, add_offset, bought=bought, sold=sold
    )
    last_share = expr("if(quantity > 0, bought, sold)")
    ranges = running_totals.withColumns(
        {"last_share": last_share, "countdown": -last_share}
    )
    return ranges.drop("bought", "sold")


def _match_share_ranges(ranges: DataFrame) -> DataFrame:
    """Split share ranges at every endpoint and match each segment to the trades that cover it."""
    trade = struct(
        "countdown", struct("trade_date", "trade_id", "quantity", "price").alias("it")
    )
    is_buy = col("quantity") > 0
    segments = _TRADES_BY_LAST_SHARE_DESC.running(
        _TRADES_BY_LAST_SHARE_DESC.number(ranges, col("last_share")),
        F.max,
        greatest,
        buy=when(is_buy, trade),
        sale=when(~is_buy, trade),
    )
    return (
        segments.selectExpr(
            "*",
            "last_share - coalesce(following, 0) AS shares",
            "least(buy.it, sale.it) AS opening",
            "if(buy IS NULL OR sale IS NULL, NULL, greatest(buy.it, sale.it)) AS closing",
        )
        .filter("shares > 0")
        .selectExpr(
            *_HOLDING_KEY,
            "last_share",
            "opening.trade_id AS open_trade_id",
            "closing.trade_id AS close_trade_id",
            "bigint(if(opening.quantity > 0, shares, -shares)) AS quantity",
            "datediff(closing.trade_date, opening.trade_date) AS days_held",
            "opening.price AS open_price",
            "closing.price AS close_price",
        )
    )
