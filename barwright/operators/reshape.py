"""Unpivot wide source data, with six columns per ticker, into one row per date and ticker."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    lit,
    regexp_extract,
    sort_array,
    split,
    when,
)

from barwright.functions.bars import MEASURES, SOURCE_COLUMN_MAPPING
from barwright.operators.normalize import standardize
from barwright.runtime.literals import sql_string_literal
from barwright.runtime.sizing import repartition_across_cores
from barwright.schemas import MissingColumns, quote_identifier

MEASURE_LABELS = {
    label: name for label, name in SOURCE_COLUMN_MAPPING.items() if name in MEASURES
}

HEADER_LINES = 3
ROWS_PER_CHUNK = 8192

_LINE_BREAKS = r"(?:\r?\n)++"
_HEADER = (
    r"\A(?:\r?\n)*+"
    rf"Price(?:,[^\n]*+)?{_LINE_BREAKS}Ticker(?:,[^\n]*+)?{_LINE_BREAKS}Date(?:,|\r?\n|\z)"
)
_LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def require_measures(wide_df: DataFrame) -> DataFrame:
    """Return `wide_df`, or raise `MissingColumns` listing the measures that no ticker has."""
    present = {
        column.partition("__")[0] for column in wide_df.columns if "__" in column
    }
    if missing := [
        label for label, name in MEASURE_LABELS.items() if not {label, name} & present
    ]:
        raise MissingColumns("The wide frame", missing)
    return wide_df


def wide_to_long(wide_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `<measure>__<ticker>` columns into one row per input row and ticker.

    Measures may use their standard name or source label, and tickers are uppercased. All-null
    rows are retained so they can be counted. The `keep` columns are copied to each output row.
    """
    columns_by_ticker: dict[str, dict[str, str]] = defaultdict(dict)
    for column in wide_df.columns:
        label, _, ticker = column.partition("__")
        if ticker:
            measure = MEASURE_LABELS.get(label, label)
            columns_by_ticker[ticker.upper()].setdefault(
                measure, quote_identifier(column)
            )
    if not columns_by_ticker:
        raise ValueError("The wide frame has no <measure>__<ticker> columns.")
    # Build one SQL expression: a Spark call per column would take seconds for a few hundred funds.
    bar_structs = []
    for ticker, columns in columns_by_ticker.items():
        fields_sql = ", ".join(
            f"double({columns.get(name, 'NULL')}) AS {name}" for name in MEASURES
        )
        bar_structs.append(
            f"struct({sql_string_literal(ticker)} AS ticker, {fields_sql})"
        )
    return standardize(
        wide_df.selectExpr(*keep, "date", f"inline(array({', '.join(bar_structs)}))")
    )


def has_valid_header() -> Column:
    """Check whether the first three non-empty lines of `body` begin with Price, Ticker and Date."""
    return coalesce(col("body").rlike(_HEADER), lit(False))


def csv_to_long(files_df: DataFrame) -> DataFrame:
    """Parse each wide CSV `body` into one row per data line and header ticker.

    Each file is parsed using its own header, keeping the leftmost of any duplicate columns.
    Missing, empty and `NaN` cells become null. Other unparseable cells also become null and flag
    the row as `malformed`. Files without a valid header produce no rows.
    """
    # Use outer explodes: for an inner explode, Spark infers a filter on the array size and pushes
    # it down to the scan, where it would reparse the whole file for each ticker.
    cells_df = (
        repartition_across_cores(_chunk_lines(files_df), "file_id", "lines_before")
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (offset, line)")
        .selectExpr(
            "file_id",
            "lines_before + offset + 1 AS line_no",
            "layout",
            "split(line, ',') AS cells",
        )
        .selectExpr("file_id", "line_no", "cells", "explode_outer(layout) AS place")
        .filter("line_no IS NOT NULL AND place IS NOT NULL")
        .selectExpr(
            "file_id",
            "line_no",
            "place.ticker",
            "cells[0] AS date_text",
            *(f"get(cells, place.{name}) AS {name}_text" for name in MEASURES),
        )
    )
    parsed_cols = {name: _parse_decimal(col(f"{name}_text")) for name in MEASURES}
    parsed_cols["date"] = regexp_extract("date_text", _LEADING_DATE, 0).try_cast("date")
    is_malformed = " OR ".join(
        f"({n} IS NULL AND {n}_text NOT IN ('', 'NaN'))" for n in parsed_cols
    )
    return cells_df.withColumns(parsed_cols).selectExpr(
        "file_id",
        "line_no",
        "date",
        "ticker",
        *MEASURES,
        f"({is_malformed}) IS TRUE AS malformed",
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Report each file's `status` and missing or extra measures, based only on its header.

    The status is `no_header`, `refused` (if there are `missing_measures`) or `accepted`. Tickers
    missing a measure that others have are counted in `partial_tickers` but do not affect it.
    """
    labels = lit(list(MEASURE_LABELS))
    cells = arrays_zip(_split_cells(0).alias("label"), _split_cells(1).alias("ticker"))
    columns = F.filter(cells, lambda c, i: (i > 0) & (c.label != "") & (c.ticker != ""))
    tickers_per_measure = (
        expr(f"filter(columns, c -> c.label = '{n}').ticker") for n in MEASURE_LABELS
    )
    partial_tickers = array_except(
        "columns.ticker", reduce(array_intersect, tickers_per_measure)
    )
    missing = array_join(array_except(labels, "columns.label"), ",")
    status = (
        when(missing == "", "accepted")
        .when(missing != "", "refused")
        .otherwise("no_header")
    )
    return (
        files_df.withColumn("lines", _split_lines())
        .withColumn("columns", when(has_valid_header(), columns))
        .select(
            *files_df.drop("body").columns,
            status.alias("status"),
            missing.alias("missing_measures"),
            array_join(sort_array(array_except("columns.label", labels)), ",").alias(
                "extra_measures"
            ),
            array_size(partial_tickers).cast("bigint").alias("partial_tickers"),
        )
    )


def _split_lines() -> Column:
    return array_remove(split("body", r"\r?\n"), "").alias("lines")


def _chunk_lines(files_df: DataFrame) -> DataFrame:
    """Split the data lines into chunks so that a large file can be parsed in parallel."""
    chunk_offsets_sql = f"sequence(0, size(lines) - {HEADER_LINES}, chunk_size)"
    return (
        _with_layout(
            files_df.filter(has_valid_header()).select("file_id", _split_lines())
        )
        .selectExpr(
            "*", f"int({ROWS_PER_CHUNK} / (size(layout) + 1)) + 1 AS chunk_size"
        )
        .selectExpr("*", f"explode({chunk_offsets_sql}) AS lines_before")
        .selectExpr(
            "file_id",
            "layout",
            "lines_before",
            f"slice(lines, {HEADER_LINES} + lines_before + 1, chunk_size) AS lines",
        )
    )


def _with_layout(files_df: DataFrame) -> DataFrame:
    """Add `layout`: the column index of each measure per header ticker, or null if missing.

    Sorting the header columns groups them by ticker, in left-to-right order within each group.
    """
    columns_sql = (
        "transform(arrays_zip(ticker, label), (c, i) -> struct(c.ticker, i, c.label))"
    )
    group_start_sql = "if(c.ticker <=> get(columns, n - 1).ticker, NULL, n)"
    group_slice_sql = "slice(columns, start + 1, coalesce(next, size(columns)) - start)"
    groups_sql = f"zip_with(starts, slice(starts, 2, size(starts)), (start, next) -> {group_slice_sql})"
    indexes_sql = ", ".join(
        f"get(filter(run, c -> c.label = '{label}'), 0).i AS {name}"
        for label, name in MEASURE_LABELS.items()
    )
    fields_sql = f"run[0].ticker AS ticker, {indexes_sql}"
    return (
        files_df.withColumns({"label": _split_cells(0), "ticker": _split_cells(1)})
        .selectExpr(
            "*",
            f"sort_array(filter({columns_sql}, c -> c.i > 0 AND c.ticker != '')) columns",
        )
        .selectExpr(
            "*",
            f"array_compact(transform(columns, (c, n) -> {group_start_sql})) AS starts",
        )
        .selectExpr(
            "*", f"transform({groups_sql}, run -> struct({fields_sql})) AS layout"
        )
    )


def _split_cells(line_index: int) -> Column:
    return split(get("lines", line_index), ",")


def _parse_decimal(text: Column) -> Column:
    """Parse decimal text strictly; a plain cast also accepts padding, hex and `Infinity`."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))
