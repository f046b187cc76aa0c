"""Ingest datasets subject to revision: economic releases and company filings.

All valid rows are kept in a `history` table, from which the `current` table is recomputed for the
keys in each load. Loads are therefore idempotent and independent of arrival order, and an
interrupted load can be completed by rerunning it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from barwright.analytics.economy import has_numeric_reading, latest_readings
from barwright.analytics.fundamentals import CONCEPTS, quarterly_fundamentals
from barwright.functions.numbers import is_finite
from barwright.operators.skew import lookup_join
from barwright.runtime.scratch import materialize, scratch_scope
from barwright.schemas import SCHEMAS
from barwright.tables.parquet import TableLayout, ParquetTable, TimePartition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RevisableDataset:
    """A dataset's table layouts, validity predicate and history-to-current aggregation."""

    landed: TableLayout
    is_usable: Callable[[], Column]
    current: TableLayout
    summarize: Callable[[DataFrame], DataFrame]


INDICATORS = RevisableDataset(
    landed=TableLayout(SCHEMAS["econ_observations"], key=("obs_id",)),
    is_usable=has_numeric_reading,
    current=TableLayout(
        schema={
            "series_code": "string",
            "obs_date": "date",
            "reading": "double",
            "released_on": "date",
            "first_reading": "double",
            "releases": "bigint",
        },
        key=("series_code", "obs_date"),
        period=TimePartition("year", "year(obs_date)"),
    ),
    summarize=latest_readings,
)

FUNDAMENTALS = RevisableDataset(
    landed=TableLayout(SCHEMAS["company_facts"], key=("fact_id",)),
    is_usable=lambda: is_finite("amount"),
    current=TableLayout(
        schema={
            "ticker": "string",
            "period_end": "date",
            **dict.fromkeys(CONCEPTS, "double"),
            "last_filed_on": "date",
            "superseded": "bigint",
        },
        key=("ticker", "period_end"),
        period=TimePartition("year", "year(period_end)"),
    ),
    summarize=quarterly_fundamentals,
)


def merge_releases(
    dataset: RevisableDataset, df: DataFrame, location: str
) -> ParquetTable:
    """Merge landed rows into the tables under `location`, and return the `current` table.

    Invalid rows are written to `rejects` and never overwrite existing values.
    """
    spark, key = df.sparkSession, dataset.current.key
    rejects = ParquetTable(spark, f"{location}/rejects", dataset.landed)
    history = ParquetTable(spark, f"{location}/history", dataset.landed)
    current = ParquetTable(spark, f"{location}/current", dataset.current)

    is_valid = coalesce(dataset.is_usable(), lit(False))
    rejected = rejects.append_unseen(df.filter(~is_valid).distinct())
    log.info("Set %d new rows aside in %s", rejected.count(), rejects.location)
    history.append_unseen(df.filter(is_valid).distinct())

    if not current.exists():
        current.overwrite(dataset.summarize(history.read()))
        return current
    with scratch_scope():
        affected_keys = df.filter(is_valid).select(*key).distinct()
        affected_history = lookup_join(history.read(), affected_keys, key, "left_semi")
        current.upsert(materialize(dataset.summarize(affected_history)))
    return current
