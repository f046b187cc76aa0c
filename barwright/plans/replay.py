"""Rebuild a lost price store from the request log and the landed feed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from barwright.functions.bars import BAR_COLUMNS, BAR_KEY
from barwright.operators.downloads import validate_download_batches
from barwright.operators.normalize import filter_complete_bars
from barwright.operators.pick import get_earliest_per_key
from barwright.operators.rules import LOAD_RULES
from barwright.operators.skew import lookup_join
from barwright.runtime.scratch import materialize
from barwright.tables.price_store import PriceStore

log = logging.getLogger(__name__)


def replay(downloads: DataFrame, feed: DataFrame, store: PriceStore) -> DataFrame:
    """Rebuild the store as if valid downloads were loaded in order; return a per-download report.

    Downloads are validated independently and the first write of a key wins, so the replay runs in
    a single pass that takes each key from the earliest accepted download containing it.
    """
    if store.exists():
        raise FileExistsError(
            f"A replay needs a new location, but {store.location} has a table"
        )
    bars = filter_complete_bars(feed).select("feed_id", "download_id", *BAR_COLUMNS)
    validation_results = materialize(
        validate_download_batches(downloads, bars, LOAD_RULES)
    )
    accepted_ids = validation_results.filter("passed").select("download_id")
    accepted_bars = lookup_join(bars, accepted_ids, ["download_id"], "left_semi").drop(
        "feed_id"
    )
    deduplicated = materialize(
        get_earliest_per_key(accepted_bars, BAR_KEY, "download_id")
    )
    log.info(
        "Rebuilt %s with %d bars", store.location, store.append(deduplicated).count()
    )

    insert_counts = deduplicated.groupBy("download_id").agg(
        count("*").alias("rows_inserted")
    )
    return (
        validation_results.selectExpr(
            "download_id", "passed AS accepted", "batch_rows AS rows_offered"
        )
        .join(insert_counts, "download_id", "left")
        .fillna({"rows_inserted": 0})
    )
