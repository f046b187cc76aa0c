"""Ordered data quality rules. A batch is rejected by the lowest-numbered rule it violates."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Rule:
    """A data quality rule.

    `broken_when` is a SQL predicate on a NaN-free row, or None for a batch-level rule.
    """

    number: int
    broken_when: str | None
    message: str


# The 16 quality rules and their rejection messages. A comparison with null is never a
# violation, and flat bars and zero volume are valid.
QUALITY_RULES = (
    Rule(1, "ticker IS NULL", "Market data contains null tickers."),
    Rule(2, "date IS NULL", "Market data contains null dates."),
    Rule(3, "close IS NULL", "Market data contains null closing prices."),
    Rule(4, "adj_close IS NULL", "Market data contains null adjusted closing prices."),
    Rule(5, "volume IS NULL", "Market data contains null volume."),
    Rule(6, None, "Market data contains duplicate date/ticker combinations."),
    Rule(7, "high < low", "Market data contains high/low price violations."),
    Rule(8, "high < open", "Market data contains high/open price violations."),
    Rule(9, "high < close", "Market data contains high/close price violations."),
    Rule(10, "open < low", "Market data contains open/low price violations."),
    Rule(11, "close < low", "Market data contains close/low price violations."),
    Rule(12, None, "Missing tickers"),
    Rule(13, "volume < 0", "Market data contains negative volume."),
    Rule(14, "open <= 0", "Market data contains invalid open prices."),
    Rule(15, "low <= 0", "Market data contains invalid low prices."),
    Rule(16, "adj_close <= 0", "Market data contains invalid adjusted closing prices."),
)

# Checked first whenever bars are stored, because a cast would silently truncate the volume.
INTEGER_VOLUME = Rule(
    0,
    "volume != rint(volume) OR volume < -pow(2, 63) OR volume >= pow(2, 63)",
    "Market data contains volume that is not a 64-bit integer.",
)
LOAD_RULES = (INTEGER_VOLUME, *QUALITY_RULES)

RULE_BY_NUMBER = {rule.number: rule for rule in LOAD_RULES}
UNIQUE_KEYS = RULE_BY_NUMBER[6]
ALL_TICKERS_PRESENT = RULE_BY_NUMBER[12]


def get_row_level_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules that can be evaluated on a single row."""
    return [rule for rule in rules if rule.broken_when]


def first_failed_rule(rules: Iterable[Rule] = LOAD_RULES) -> Column:
    """Return the number of the first rule that a NaN-free row violates, or null if none."""
    cases = " ".join(
        f"WHEN {rule.broken_when} THEN {rule.number}"
        for rule in get_row_level_rules(rules)
    )
    return expr(f"CASE {cases} END")


def is_loadable() -> Column:
    """Check whether a complete bar passes all row-level load rules."""
    return first_failed_rule().isNull()


def rule_message(rule_no_col: str) -> Column:
    """Map the rule number in `rule_no_col` to its message."""
    cases = " ".join(f"WHEN {rule.number} THEN '{rule.message}'" for rule in LOAD_RULES)
    return expr(f"CASE {rule_no_col} {cases} END")
