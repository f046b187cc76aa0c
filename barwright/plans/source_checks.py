"""Report schema drift by column name, so a changed source is not mistaken for an empty one."""

import logging

from pyspark.sql import DataFrame

from barwright.functions.bars import BAR_COLUMNS
from barwright.operators.reshape import MEASURE_LABELS, validate_headers
from barwright.runtime.reporting import count_by
from barwright.runtime.scratch import materialize
from barwright.schemas import MissingColumns, require_columns
from barwright.tables.parquet import TableLayout, ParquetTable

log = logging.getLogger(__name__)

REJECTED_HEADERS = TableLayout(
    schema={
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "status": "string",
        "missing_measures": "string",
    },
    key=("file_name", "landed_at"),
)


def validate_file_headers(files: DataFrame, rejects_location: str) -> DataFrame:
    """Validate the header of every wide CSV file, and record each rejected file once."""
    results = materialize(validate_headers(files))
    rejects = ParquetTable(files.sparkSession, rejects_location, REJECTED_HEADERS)
    rejects.append_unseen(results.filter("status != 'accepted'"))
    log.info(
        "Files by status: %s; see %s", count_by(results, "status"), rejects_location
    )
    return results


def require_source_columns(source: DataFrame) -> None:
    """Raise `MissingColumns` listing all required columns that the source lacks, if any.

    The source is a long-format feed, or a wide CSV file as a row with `file_name` and `body`.
    Extra columns and column order are ignored.
    """
    if not {"file_name", "body"} <= set(source.columns):
        require_columns(source, BAR_COLUMNS, "The feed")
    elif rejected := validate_headers(source).filter("status != 'accepted'").first():
        missing = rejected.missing_measures
        raise MissingColumns(
            rejected.file_name, missing.split(",") if missing else [*MEASURE_LABELS]
        )
