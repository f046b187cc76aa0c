"""Helpers for building DataFrames and columns from small Python values."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.schemas import Schema, to_ddl


def literal_frame(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def literal_array(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal of numbers or dates without making a JVM call for each value."""
    csv_values = ",".join(map(str, values))
    elements = split(lit(csv_values), ",") if csv_values else array()
    return elements.cast(f"array<{element_type}>")


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
