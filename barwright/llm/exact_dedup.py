"""Exact deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are sorted to give equal blocks the same integer label (`name`).
Adjacent names are repeatedly paired and relabeled until each text has one name. Only the first round
shuffles text, and each later round halves the row count. Hashes only partition values for sorting,
so a collision cannot produce a false duplicate. Uses only built-in Spark SQL functions.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from barwright.llm.documents import (
    DOCUMENT_KEY,
    anti_join_documents,
    split_by_id_filter,
    text_sha256,
)
from barwright.operators.skew import HotKeys, lookup_join, salted_join
from barwright.runtime.scratch import materialize
from barwright.runtime.sizing import get_max_tasks, get_rows_per_task

BLOCK_BYTES = 2048

# Number of independently sorted hash buckets (runs). Each holds a few thousand blocks at 100 TB.
SORT_RUNS = 1 << 24

# Below this many rows in a round, detecting skewed runs takes longer than sorting them.
SMALL_INPUT_ROWS = 20_000


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents by identical text and return each document's `keep_id` and `group_size`.

    The largest id in a group is marked `kept`; null ids sort lowest. Null and empty texts form one
    group. Rows with the same id and text are deduplicated, but all count toward `group_size`.
    A text of n bytes takes log2(n / block_bytes) pairing rounds. Empty input produces empty output.
    """
    identities = _compute_text_identities(docs, block_bytes)
    groups = identities.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"))
    keep_id = coalesce("keep_id", "doc_id")
    return salted_join(identities, duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ties are broken arbitrarily."""
    duplicates = materialize(
        find_exact_duplicates(docs, block_bytes).filter("group_size > 1")
    )
    candidates, unique_docs = split_by_id_filter(docs, duplicates)
    retained_docs = anti_join_documents(candidates, duplicates.filter("NOT kept"))
    deduplicated = retained_docs.groupBy("doc_id", text_sha256()).agg(
        first(struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_text_identities(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each document to one `name`, recording the round as `level`. Equal texts share both."""
    pieces = _split_into_blocks(docs, block_bytes)
    size = docs.count()
    results_by_level = []
    while size or not results_by_level:
        named_pieces = materialize(_assign_piece_names(pieces, size))
        results_by_level.append(
            named_pieces.filter("last = 0").withColumn(
                "level", lit(len(results_by_level))
            )
        )
        pending = named_pieces.filter("last > 0")
        pieces = _pair_adjacent_pieces(pending)
        size = pending.filter("position % 2 = 0").count()
    identities = reduce(DataFrame.union, results_by_level).groupBy(
        *DOCUMENT_KEY, "level", "name"
    )
    return materialize(identities.agg(F.sum("repeats").alias("repeats")))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode text into one `value` per `position`, 0 to `last`. Empty text yields one empty block."""
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    return (
        docs.select("doc_id", text_sha256(), text_bytes.alias("data"))
        .withColumn(
            "last", expr(f"greatest(length(data) - 1, 0) div {block_bytes}").cast("int")
        )
        .withColumn("position", explode(sequence(lit(0), "last")))
        .withColumn(
            "value", substring("data", col("position") * block_bytes + 1, block_bytes)
        )
        .withColumn("repeats", lit(1).cast("bigint"))
        .drop("data")
    )


def _pair_adjacent_pieces(named_pieces: DataFrame) -> DataFrame:
    """Pair adjacent names for the next round. An unpaired trailing name is paired with null."""
    is_left = col("position") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = F.max(when(~is_left, col("name")))
    parent_position_cols = [
        shiftright(col_name, 1).alias(col_name) for col_name in ("last", "position")
    ]
    return named_pieces.groupBy(*DOCUMENT_KEY, *parent_position_cols).agg(
        struct(left.alias("left"), right.alias("right")).alias("value"),
        F.sum(when(is_left, col("repeats"))).alias("repeats"),
    )


def _assign_piece_names(pieces: DataFrame, size: int) -> DataFrame:
    """Replace each `value` with its integer `name`. `size` is a lower bound on the row count.

    Skewed runs (those exceeding the per-task row threshold) are deduplicated before sorting, and
    their names are joined back to the original rows. Both paths assign the same names.
    """
    spark = pieces.sparkSession
    pieces = pieces.withColumn("run", pmod(xxhash64("value"), SORT_RUNS))
    hot_keys = None
    if size > min(SMALL_INPUT_ROWS, get_rows_per_task(spark)):
        skew_threshold = min(
            max(size // get_max_tasks(spark), 100), get_rows_per_task(spark)
        )
        hot_keys = HotKeys.among(pieces, ["run"], skew_threshold)
    if not hot_keys:
        return _rank_pieces(pieces).drop("run", "value")
    cold, hot = hot_keys.divide(pieces)
    name_lookup = materialize(_rank_pieces(hot.select("run", "value").distinct()))
    return (
        _rank_pieces(cold)
        .unionByName(lookup_join(hot, name_lookup, ["run", "value"]))
        .drop("run", "value")
    )


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    rank = dense_rank().over(Window.partitionBy("run").orderBy("value"))
    return pieces.withColumn("name", rank.cast("bigint") * SORT_RUNS + col("run"))
