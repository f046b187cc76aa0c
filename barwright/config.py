"""Date range configuration for an ingestion run."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

HISTORY_START = date(2020, 1, 1)


@dataclass(frozen=True)
class RunWindow:
    """The range of trading days that a run may load.

    The run date is excluded because its bars are not final until the market closes.
    """

    history_start: date = HISTORY_START
    run_date: date = field(default_factory=date.today)

    def covers(self, date_col: str = "date") -> Column:
        """Return a date range predicate, using literals so Spark pushes it down to the scan."""
        return (col(date_col) >= self.history_start) & (col(date_col) < self.run_date)
