"""Join strategies for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which excludes the common join with an aggregate on the same key. These joins do not rely on AQE.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import (
    fits_broadcast,
    is_small_input,
    get_max_tasks,
    get_rows_per_task,
)

PROBES_PER_TASK = 200

# Several salts can hash to the same partition, so each covers only a fraction of a task's rows.
SALTS_PER_TASK = 8

TASKS_COL = "_tasks"
_SALT_COL = "_salt"
_SALT_BUCKET_COL = "_lane"


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that would overload one task, with their task counts in `TASKS_COL`.

    The counts are estimates and affect only partitioning, never results. If there are no hot keys,
    the instance is falsy, and salting and replication are no-ops.
    """

    keys: tuple[str, ...]
    loads: DataFrame | None = None
    total_tasks: int = 0
    peak_tasks: int = 0

    @classmethod
    def among(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ) -> "HotKeys":
        """Sample `rows` for keys that exceed `rows_per_task` (default: the session setting)."""
        if rows_per_task is None and is_small_input(rows):
            return cls(tuple(keys))
        rows_per_task = rows_per_task or get_rows_per_task(rows.sparkSession)
        samples_per_task = min(rows_per_task, PROBES_PER_TASK)
        sample_df = rows.select(*keys).sample(
            fraction=samples_per_task / rows_per_task, seed=0
        )
        return cls.by_load(
            sample_df.groupBy(*keys).agg(
                (count("*") / samples_per_task).alias(TASKS_COL)
            )
        )

    @classmethod
    def by_load(cls, loads_df: DataFrame) -> "HotKeys":
        """Select the keys whose estimated workload in `TASKS_COL` exceeds one task."""
        spark = loads_df.sparkSession
        keys = tuple(name for name in loads_df.columns if name != TASKS_COL)
        tasks = least(ceil(TASKS_COL), lit(get_max_tasks(spark)))
        hot_keys_df = materialize(
            loads_df.filter(col(TASKS_COL) > 1).withColumn(TASKS_COL, tasks)
        )
        total_tasks, peak_tasks = hot_keys_df.agg(
            F.sum(TASKS_COL), F.max(TASKS_COL)
        ).first()
        return (
            cls(keys, hot_keys_df, total_tasks, peak_tasks)
            if total_tasks
            else cls(keys)
        )

    def __bool__(self) -> bool:
        return self.loads is not None

    @property
    def salted_keys(self) -> list[str]:
        """The columns used to partition and join salted rows."""
        return [*self.keys, _SALT_COL] if self else list(self.keys)

    def salt(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt hot-key rows with a hash of `by`, which is deterministic across task retries."""
        if not self:
            return rows
        salt = when(col(TASKS_COL).isNull(), 0).otherwise(
            pmod(xxhash64(*by), _salt_count())
        )
        return self._tag(rows).withColumn(_SALT_COL, salt).drop(TASKS_COL)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value; other rows appear once."""
        if not self:
            return rows
        all_salts = explode(sequence(lit(0), coalesce(_salt_count() - 1, lit(0))))
        return self._tag(rows).withColumn(_SALT_COL, all_salts).drop(TASKS_COL)

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into cold-key and hot-key DataFrames. Requires at least one hot key."""
        tagged_df = self._tag(rows)
        is_cold = col(TASKS_COL).isNull()
        return tagged_df.filter(is_cold).drop(TASKS_COL), tagged_df.filter(
            ~is_cold
        ).drop(TASKS_COL)

    def _tag(self, rows: DataFrame) -> DataFrame:
        """Add `TASKS_COL`, which is null for cold keys. A null key can also be hot."""
        if fits_broadcast(self.loads):
            return _null_safe_join(rows, broadcast(self.loads), self.keys)
        # Salt this join too: shuffling on the key alone would put a hot key in one partition.
        salted_df = rows.withColumn(
            _SALT_BUCKET_COL, pmod(xxhash64(*rows.columns), self.peak_tasks)
        )
        all_buckets = explode(sequence(lit(0), lit(self.peak_tasks - 1)))
        hot_keys_df = self.loads.withColumn(_SALT_BUCKET_COL, all_buckets)
        return _null_safe_join(
            salted_df, hot_keys_df, (*self.keys, _SALT_BUCKET_COL)
        ).drop(_SALT_BUCKET_COL)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` to reduce skew.

    The salt is a hash of all columns, so give exact duplicates an ID or pre-aggregate them.
    `tasks` overrides the session's number of shuffle partitions.
    """
    hot_keys = HotKeys.among(rows, on)
    if hot_keys and how in ("left_semi", "left_anti"):
        # Deduplicate hot keys on the right: it may be equally skewed, and one match is enough.
        cold_df, hot_df = hot_keys.divide(other.select(*on))
        other = cold_df.union(hot_df.distinct())
    sides = hot_keys.salt(rows, by=rows.columns), hot_keys.replicate(other)
    if tasks:
        sides = (side.repartition(tasks, *hot_keys.salted_keys) for side in sides)
    salted_df, replicated_df = sides
    return salted_df.join(replicated_df, hot_keys.salted_keys, how).drop(_SALT_COL)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to a much smaller `lookup` table that may still grow with the data.

    A lookup not known to be small is materialized to measure its size. If it fits, it is broadcast
    to avoid shuffling `rows`; otherwise the join is salted, using `tasks` partitions if given.
    """
    if is_small_input(rows):
        return rows.join(lookup, list(on), how)
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, tasks)


def uniform_salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join on narrow, distinct `rows`, salting every key.

    Rows are hashed into one salt bucket per task, and each key is looked up once per bucket. This
    shuffles the keys more often than `salted_join` but needs no pass to detect hot keys, which
    suits iterative algorithms.
    """
    salted_df = rows.withColumn(
        _SALT_BUCKET_COL,
        pmod(xxhash64(*rows.columns), get_max_tasks(rows.sparkSession)),
    )
    matches_df = (
        salted_df.select(*on, _SALT_BUCKET_COL).distinct().join(lookup, list(on))
    )
    return salted_df.join(matches_df, [*on, _SALT_BUCKET_COL], how).drop(
        _SALT_BUCKET_COL
    )


def _null_safe_join(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {name: f"_hot_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(
        hot_keys_df.withColumnsRenamed(aliases), join_conditions, "left"
    ).drop(*aliases.values())


def _salt_count() -> Column:
    return col(TASKS_COL) * SALTS_PER_TASK
