"""Skew-safe rank, lag/lead and running aggregates over groups of any size.

A window sorts each group in a single task. To avoid that bottleneck, hot groups are
range-partitioned into slices that are windowed independently. One summary row per slice is then
used to correct the results across slice boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from barwright.operators.skew import HotKeys, lookup_join, salted_join
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import (
    is_small_input,
    get_max_tasks,
    materialize_for_reuse,
)

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by the non-null columns `keys`, sorted ascending by `order`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Slice hot groups and run `transform`, which may filter and call `number` or `running`."""
        hot_keys = HotKeys.among(df, self.keys)
        if not hot_keys:
            return transform(df)
        cold_df, hot_df = hot_keys.divide(df)
        num_slices = min(hot_keys.total_tasks, get_max_tasks(df.sparkSession))
        # Range bounds are sampled, so materialize the slices to keep them stable for later reads.
        range_partitioned = hot_df.repartitionByRange(
            num_slices, *self.keys, *self.order
        )
        sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
        # A fixed partition count stops highly compressible slices from coalescing into one task.
        repartitioned = sliced.repartitionById(num_slices, _SLICE)
        return transform(cold_df).unionByName(transform(repartitioned).drop(_SLICE))

    def rank(self, df: DataFrame) -> DataFrame:
        """Add the 1-based rank as `position`, along with `group_size`."""
        return self.apply(materialize_for_reuse(df), self.number).drop(
            "previous", "following"
        )

    def rank_with_ties(self, df: DataFrame, unique: str) -> DataFrame:
        """Like `rank`, but scales to any number of tied rows, which share their lowest position.

        Tied rows would all land in one slice, so `unique` is used as a temporary tiebreaker.
        """
        if is_small_input(df):
            return self.rank(df)
        ranked = materialize_for_reuse(
            OrderedGroups(self.keys, (*self.order, unique)).rank(df)
        )
        tie_keys = [*self.keys, *self.order]
        min_positions = ranked.groupBy(*tie_keys).agg(
            F.min("position").alias("position")
        )
        return salted_join(ranked.drop("position"), min_positions, tie_keys).select(
            *ranked.columns
        )

    def number(self, df: DataFrame, value: Column | None = None) -> DataFrame:
        """Add `position`, `group_size`, `previous` and `following`. Call within `apply`.

        `previous` and `following` are the lag and lead of `value`. They require a non-null value
        and an ordering without ties.
        """
        value = lit(True) if value is None else value
        if _SLICE not in df.columns:
            return df.withColumns(self._within(Window.partitionBy(*self.keys), value))
        slice_key = [*self.keys, _SLICE]
        numbered = df.withColumns(self._within(Window.partitionBy(*slice_key), value))
        return (
            lookup_join(numbered, self._surroundings(df, value), slice_key)
            .withColumns(
                {
                    "position": col("position") + col("_around.rows_before"),
                    "group_size": col("_around.group_size"),
                    "previous": coalesce("previous", "_around.previous"),
                    "following": coalesce("following", "_around.following"),
                }
            )
            .drop("_around")
        )

    def running(
        self, df: DataFrame, agg_fn: Callable, merge_fn: Callable, **values: Column
    ) -> DataFrame:
        """Add a running aggregate of each named value per group. Call within `apply`.

        `merge_fn` combines the slice's running result with the aggregate of all preceding slices.
        Its second argument is null for a group's first slice.
        """
        partition_cols = (
            [*self.keys, _SLICE] if _SLICE in df.columns else list(self.keys)
        )
        frame_start = Window.unboundedPreceding
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(frame_start, 0)
        )
        running_df = df.withColumns(
            {n: agg_fn(value).over(running_window) for n, value in values.items()}
        )
        if _SLICE not in df.columns:
            return running_df
        slice_totals = df.groupBy(*partition_cols).agg(
            *(agg_fn(value).alias(n) for n, value in values.items())
        )
        prior_slices = (
            Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(frame_start, -1)
        )
        prior_totals = struct(
            *(agg_fn(name).over(prior_slices).alias(name) for name in values)
        )
        return (
            lookup_join(
                running_df,
                slice_totals.select(*partition_cols, prior_totals.alias("_before")),
                partition_cols,
            )
            .withColumns(
                {name: merge_fn(col(name), col("_before")[name]) for name in values}
            )
            .drop("_before")
        )

    def _within(self, group_window: WindowSpec, value: Column) -> dict[str, Column]:
        ordered = group_window.orderBy(*self.order)
        full_frame = ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "position": F.rank().over(ordered).cast("bigint"),
            "group_size": count("*").over(full_frame),
            "previous": lag(value).over(ordered),
            "following": lead(value).over(ordered),
        }

    def _surroundings(self, df: DataFrame, value: Column) -> DataFrame:
        """Return each slice's row offset, group size and the boundary values of adjacent slices."""
        sort_key = struct(*self.order)
        slice_stats = df.groupBy(*self.keys, _SLICE).agg(
            count("*").alias("_rows"),
            min_by(value, sort_key).alias("_first"),
            max_by(value, sort_key).alias("_last"),
        )
        group_window = Window.partitionBy(*self.keys)
        ordered = group_window.orderBy(_SLICE)
        slice_context = struct(
            (F.sum("_rows").over(ordered) - col("_rows")).alias("rows_before"),
            F.sum("_rows").over(group_window).alias("group_size"),
            lag("_last").over(ordered).alias("previous"),
            lead("_first").over(ordered).alias("following"),
        )
        return slice_stats.select(*self.keys, _SLICE, slice_context.alias("_around"))


def rank_all(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add each row's global rank as `position` and the total row count as `group_size`."""
    return (
        OrderedGroups(("_all",), order_cols)
        .rank(df.withColumn("_all", lit(0)))
        .drop("_all")
    )
