"""Partition pairwise comparisons within each group into tasks of bounded size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, pmod, xxhash64

from barwright.operators.skew import lookup_join

BLOCK_SIZE = 512


def with_blocks(
    members_df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Hash-partition each group's tickers into `blocks` blocks of about `block_size` members."""
    large_groups_df = (
        members_df.groupBy(*group_cols)
        .agg(ceil(count("*") / block_size).cast("int").alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        lookup_join(members_df, large_groups_df, group_cols, "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("ticker"), "blocks").cast("int"))
    )


def compare_in_tiles(
    members_df: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to each tile (one block or a pair of blocks) of `with_blocks` output.

    Any two members of a group are paired as `block` and `other_block` in exactly one tile. Members
    are replicated once per block rather than once per pair, and row pairs are never shuffled.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare_fn(tile)

    replicated_df = members_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other_block"
    ).selectExpr(
        "*", "least(block, other_block) AS low", "greatest(block, other_block) AS high"
    )
    return replicated_df.groupBy(*group_cols, "low", "high").applyInArrow(
        compare_tile, schema
    )
