"""Batch and streaming readers for Parquet landing tables with declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from barwright.runtime.files import SharedPath
from barwright.schemas import SCHEMAS, to_ddl, require_columns


def read_landed(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read Parquet with the schema declared for `table`, or raise `MissingColumns`.

    Spark would read a missing column as nulls, making a renamed column look like an empty feed.
    """
    schema = SCHEMAS[table]
    landed_df = require_columns(spark.read.parquet(location), schema, location)
    if landed_df.dtypes == list(schema.items()):
        return landed_df
    return spark.read.schema(to_ddl(schema)).parquet(location)


def read_universe(spark: SparkSession, location: str) -> DataFrame:
    """Read the ticker universe, filtering on `active` if present. Only `ticker` is required."""
    universe_df = require_columns(spark.read.parquet(location), ["ticker"], location)
    return (
        universe_df.filter("active") if "active" in universe_df.columns else universe_df
    )


def stream_landed(
    spark: SparkSession, table: str, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at `location`, oldest first.

    Any existing data must have the declared columns.
    """
    if any(SharedPath(spark, location).visible_names()):
        read_landed(spark, table, location)
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if SharedPath(spark, location).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        location = re.sub(r"[^/]+$", r"{\g<0>}", location)
    return reader.parquet(location)
