"""Standalone load stage for bars that were validated upstream."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barwright.tables.price_store import PriceStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load, and whether it `created` the table.

    `rows_inserted` and `rows_after` are read from disk.
    """

    created: bool
    rows_offered: int
    rows_inserted: int
    rows_after: int


def load_bars(bars_df: DataFrame, store: PriceStore) -> LoadReport:
    """Create the store from `bars_df`, or append the bars whose (date, ticker) key is new.

    The input is not validated or deduplicated: a new key that appears twice is stored twice.
    """
    created = not store.exists()
    inserted_df = store.append_unseen(bars_df)
    report = LoadReport(
        created, bars_df.count(), inserted_df.count(), store.read().count()
    )
    log.info("%s: %s", store.location, report)
    return report
