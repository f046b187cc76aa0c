import math

import pytest

from barwright.operators.quality import BatchRejected, validate_batches, require_valid
from barwright.runtime.literals import literal_frame
from tests.rows import make_bar, make_feed_df, values

# Overrides for a bar with low 7.5, open and close 10, and high 12.5. Several violate more than
# one rule, so these cases also verify rule precedence.
VIOLATION_CASES = [
    ({"ticker": None}, 1, "null tickers"),
    ({"date": None}, 2, "null dates"),
    ({"close": None}, 3, "null closing prices"),
    ({"close": math.nan}, 3, "null closing prices"),
    ({"adj_close": None}, 4, "null adjusted closing prices"),
    ({"volume": math.nan}, 5, "null volume"),
    ({"ticker": "B", "high": 1.0}, 6, "duplicate date/ticker combinations"),
    ({"high": 7.0, "close": 6.0}, 7, "high/low price violations"),
    ({"high": 8.0}, 8, "high/open price violations"),
    ({"close": 13.0}, 9, "high/close price violations"),
    ({"open": 7.0, "close": 7.0}, 10, "open/low price violations"),
    ({"close": 7.0, "ticker": "C"}, 11, "close/low price violations"),
    ({"volume": -1, "low": 0.0}, 13, "negative volume"),
    ({"open": 0.0, "low": 0.0}, 14, "invalid open prices"),
    ({"low": -0.0, "adj_close": 0.0}, 15, "invalid low prices"),
    ({"adj_close": 0.0}, 16, "invalid adjusted closing prices"),
]


@pytest.mark.parametrize(("fault", "rule_no", "subject"), VIOLATION_CASES)
def test_validation_reports_lowest_numbered_violated_rule(
    spark, fault, rule_no, subject
):
    with pytest.raises(BatchRejected) as exc_info:
        require_valid(
            make_feed_df(spark, make_bar("A", 0) | fault, make_bar("B", 0)), ["A", "B"]
        )
    assert exc_info.value.rule.number == rule_no
    assert str(exc_info.value) == f"Market data contains {subject}."


def test_validation_reports_missing_tickers_before_negative_values(spark):
    batch = make_feed_df(
        spark, make_bar("a", 0), make_bar("B ", 0), make_bar("C", 0, volume=-1)
    )
    with pytest.raises(ValueError, match=r"^Missing tickers: \{'A', 'B'\} \(2 in all"):
        require_valid(batch, {"C", "B", "A"})


def test_validation_accepts_edge_cases_not_covered_by_rules(spark):
    edge_case_bars = [
        make_bar("A", 0, high=10.0, low=10.0, volume=0),
        make_bar("A", 1, open=None, high=math.nan),
        make_bar("A", 2, low=math.nan),
        make_bar("A", 3, high=math.inf, adj_close=99.0, volume=1.5),
        make_bar("", 0),
    ]
    require_valid(make_feed_df(spark, *edge_case_bars), ["A"])


def test_validation_distinguishes_duplicate_and_distinct_dates_across_blocks(spark):
    days = [*range(-18700, -18560), *range(130)]
    feed = make_feed_df(
        spark,
        *(make_bar("A", day, download_id=1) for day in days),
        *(make_bar("A", day, download_id=2) for day in [*days, days[20]]),
    )
    expected_tickers = literal_frame(
        spark, [], {"download_id": "bigint", "ticker": "string"}
    )
    assert values(validate_batches(feed, expected_tickers, "download_id")) == [
        (1, 270, None),
        (2, 271, 6),
    ]
