"""Readers for downloads in the source's wide format: Parquet pulls and folders of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.operators.ordering import rank_all
from barwright.runtime.files import SharedPath
from barwright.runtime.literals import literal_frame
from barwright.schemas import SCHEMAS, to_ddl


def read_wide_pulls(spark: SparkSession, location: str) -> DataFrame:
    """Read wide-format pulls. Column names depend on the tickers, so only types are declared."""
    columns = spark.read.option("mergeSchema", True).parquet(location).columns
    fixed_types = {"pull_id": "bigint", "date": "timestamp_ntz"}
    schema = {name: fixed_types.get(name, "double") for name in columns}
    return spark.read.schema(to_ddl(schema)).parquet(location)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV downloads in a folder into the `feed_files` schema.

    File IDs are assigned by modification time, then name. The extension is case-insensitive. Spark
    lists zero-byte files but does not read them, so they are added from the folder listing.
    """
    empty_files = SharedPath(spark, folder).empty_files()
    records = (
        {"path": path, "millis": ms}
        for path, ms in empty_files
        if path.lower().endswith(".csv")
    )
    empty_files_df = literal_frame(
        spark, records, {"path": "string", "millis": "bigint"}
    )
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]")
        .load(folder)
        .select("path", "modificationTime", "content")
        .union(empty_files_df.selectExpr("path", "timestamp_millis(millis)", "X''"))
        .selectExpr(
            "path AS file_name",
            "convert_timezone('UTC', modificationTime) AS landed_at",
            "make_valid_utf8(CAST(content AS string)) AS body",
        )
    )
    ranked_df = rank_all(
        files_df.select("file_name", "landed_at"), "landed_at", "file_name"
    )
    file_ids_df = ranked_df.select("file_name", col("position").alias("file_id"))
    return files_df.join(file_ids_df, "file_name").select(*SCHEMAS["feed_files"])
