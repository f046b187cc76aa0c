"""The market calendar: the days on which any ticker has a stored bar."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, get, lit, when

from barwright.functions.days import DAYS_PER_BLOCK, day_block, earlier_day_bits
from barwright.runtime.literals import literal_array

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class MarketCalendar:
    """Maps market days to zero-based indices, so date ranges become integer ranges.

    The calendar has at most 366 entries per year regardless of the number of tickers. It is
    embedded in expressions as a literal, so converting between dates and indices needs no join.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, prices: DataFrame) -> "MarketCalendar":
        return cls(
            tuple(
                sorted(row.date for row in prices.select("date").distinct().collect())
            )
        )

    def __len__(self) -> int:
        return len(self.dates)

    def epoch_days(self) -> list[int]:
        """Return the dates as days since the Unix epoch."""
        return [(day - _EPOCH).days for day in self.dates]

    def date_of(self, day_index: Column | str) -> Column:
        """Return the date for a market day index, or null if it is out of range."""
        return get(literal_array(self.dates, "date"), day_index)

    def day_of(self, date_col: str) -> Column:
        """Return the index of the first market day on or after a date, or `len(self)` if none.

        The index equals the number of market days before the date: the total for earlier blocks,
        plus the number of lower bits set in the bitmask of the date's own block.
        """
        if not self.dates:
            return lit(0)
        bit_positions = [divmod(day, DAYS_PER_BLOCK) for day in self.epoch_days()]
        first_block = bit_positions[0][0]
        last_block = bit_positions[-1][0]
        masks = [0] * (last_block - first_block + 1)
        for block, bit in bit_positions:
            masks[block - first_block] |= 1 << bit
        block_offsets = literal_array(
            accumulate(map(int.bit_count, masks), initial=0), "int"
        )
        # Drop the top bit: it never counts as an earlier day and would overflow a signed long.
        lower_bits = literal_array((mask % (1 << 63) for mask in masks), "bigint")

        index = day_block(date_col) - first_block
        day_offset = bit_count(
            get(lower_bits, index).bitwiseAND(earlier_day_bits(date_col))
        )
        return (
            when(index < 0, 0)
            .when(index >= len(masks), len(self))
            .otherwise(get(block_offsets, index) + day_offset)
        )
