"""A merge-on-read table optimized for frequent upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.operators.pick import get_latest_per_key
from barwright.operators.skew import lookup_join
from barwright.runtime.sizing import estimate_input_bytes
from barwright.schemas import Schema
from barwright.tables.parquet import TableLayout, ParquetTable
from barwright.tables.versions import Version

BATCH_ID = "batch_id"
UPSERTS_PER_FOLD = 24


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with batch size rather than table size.

    Upserts append rows, and reads keep the row with the highest `revision` per key, so batch
    replays are idempotent. Upserts are periodically compacted to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: tuple[str, ...],
        revision: str = BATCH_ID,
    ):
        layout = TableLayout({**schema, revision: "bigint"}, key, dense=True)
        self.table = ParquetTable(spark, location, layout)
        self.checkpoint = f"{location}/_checkpoint"
        self._columns = list(schema)
        self._revision = revision

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to the key columns in `among`."""
        version = self.table.version()
        if among is None:
            df = self.table.read(version)
        else:
            pruned_df = self.table.read_near(among, version)
            df = lookup_join(pruned_df, among.distinct(), among.columns, "left_semi")
        return (self._latest(df) if len(version.folders) > 1 else df).select(
            *self._columns
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the written rows."""
        written_df = self.table.append(df.withColumn(BATCH_ID, lit(batch_id)), batch_id)
        if len(self.table.version().folders) > UPSERTS_PER_FOLD:
            self._fold()
        return written_df

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` is the last committed batch, which indicates a replay."""
        return self.table.version().source_version == batch_id

    def _fold(self) -> None:
        """Compact the upserts, skipping previously compacted data until newer data is as large."""
        version = self.table.version()
        sizes = [
            estimate_input_bytes(self.table.read(Version(folders=[f])))
            for f in version.folders
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        folders_to_compact = version.folders[start:]
        compacted_df = self._latest(
            self.table.read(Version(folders=folders_to_compact))
        )
        self.table.replace_folders(version, folders_to_compact, compacted_df)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.table.layout.key, self._revision)
