"""Ingest, maintain and query daily market prices."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.config import HISTORY_START, RunWindow
from barwright.operators.extract import Universe
from barwright.operators.quality import BatchRejected, require_valid
from barwright.plans import (
    adoption,
    ingest,
    maintenance,
    models,
    nightly,
    quarantine,
    releases,
    replay,
    wide_files,
)
from barwright.plans.star_schema import build_star
from barwright.plans.warehouse import Warehouse
from barwright.queries.catalog import QUERIES
from barwright.queries.folder import DataFolder
from barwright.runtime.session import build_session
from barwright.schemas import MissingColumns
from barwright.sources.landed import read_landed, read_universe, stream_landed
from barwright.sources.wide import read_csv_folder
from barwright.streaming.bars import CurrentBars, start_ingestion
from barwright.streaming.monitors import DownloadStatus, HourlyQuality
from barwright.streaming.positions import LivePositions
from barwright.streaming.quotes import QuoteBoard
from barwright.streaming.runner import Runner
from barwright.tables.coverage import CoverageTable
from barwright.tables.price_store import PriceStore, read_prices

log = logging.getLogger(__name__)

_LOCATION_HELP = {
    "feed": "Parquet table of landed bars",
    "store": "the price store; loading creates it if it is absent",
    "existing": "Parquet table of bars, whose dates may be timestamps",
    "files": "folder of wide CSV downloads",
    "rejects": "table for rejected files",
    "quarantine": "table for bars that break a rule",
    "returns": "table of daily returns",
    "downloads": "Parquet table of logged requests",
    "landed": "Parquet table of landed figures",
    "tables": "folder for the current, history and rejects tables",
    "securities": "Parquet table of listed securities",
    "models": "folder for the derived tables",
    "table": "the live table, which also keeps the stream's checkpoint",
    "data": "folder with one <table>.parquet per table",
}
_LIVE_TABLES = {
    "bars": (CurrentBars, ["price_feed"]),
    "quotes": (QuoteBoard, ["price_feed"]),
    "quality": (HourlyQuality, ["price_feed"]),
    "downloads": (DownloadStatus, ["downloads", "price_feed"]),
    "positions": (LivePositions, ["portfolio_trades"]),
}


class Commands:
    """One method per command, on a session and the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def ingest(self) -> None:
        """The daily run. Fails at the first group of tickers that breaks a rule."""
        coverage = self.options.coverage and CoverageTable(
            self.spark, self.options.coverage
        )
        ingest.ingest(self._universe, self._feed, self._store, self._window, coverage)

    def ingest_or_quarantine(self) -> None:
        """The daily run for large universes: bad bars are set aside and stop nothing."""
        quarantine.ingest_or_quarantine(
            self._universe,
            self._feed,
            self._store,
            self.options.quarantine,
            self._window,
        )

    def nightly(self) -> None:
        """The daily run, then a refresh of the daily returns."""
        returns = nightly.ReturnTable(self.spark, self.options.returns)
        report, _ = nightly.run_nightly(
            self._universe, self._feed, self._store, returns, self._window
        )
        if report.rejection:
            raise report.rejection

    def validate(self) -> None:
        """Check a landed batch against the 16 rules, and write nothing."""
        require_valid(self._feed, self._universe)

    def ingest_files(self) -> None:
        """Load a folder of wide CSV downloads."""
        files = read_csv_folder(self.spark, self.options.files)
        wide_files.ingest_files(files, self._store, self.options.rejects)

    def ingest_stream(self) -> None:
        """Load bars continuously as they land."""
        options = self.options
        feed = stream_landed(
            self.spark, "price_feed", options.feed, options.files_per_batch
        )
        start_ingestion(
            feed,
            self._store,
            options.quarantine,
            options.history_start,
            Runner(options.every),
        ).awaitTermination()

    def ingest_indicators(self) -> None:
        """Merge economic releases into the indicator table."""
        rows = read_landed(self.spark, "econ_observations", self.options.landed)
        releases.merge_releases(releases.INDICATORS, rows, self.options.tables)

    def ingest_fundamentals(self) -> None:
        """Merge filed company figures into the fundamentals table."""
        rows = read_landed(self.spark, "company_facts", self.options.landed)
        releases.merge_releases(releases.FUNDAMENTALS, rows, self.options.tables)

    def merge_revisions(self) -> None:
        """Take over the source's corrections and restatements."""
        maintenance.merge_revisions(self._feed, self._store, self._window)

    def repair_gaps(self) -> None:
        """Fill holes inside stored histories."""
        maintenance.repair_gaps(self._feed, self._store, self._window)

    def compact(self) -> None:
        """Rewrite the store into one folder per year."""
        maintenance.compact(self._store)

    def adopt(self) -> None:
        """Start a store from an existing Parquet table, whose files it shares but never changes."""
        adoption.adopt(self.options.existing, self._store)

    def list_unused(self) -> None:
        """Print the store's replaced files and folders, which a retention job may remove."""
        for path in self._store.unused_paths():
            print(path)

    def sql(self) -> None:
        """Run a SQL statement, in which the store is the table raw_market_prices."""
        read_prices(self.spark, self.options.store).createOrReplaceTempView(
            "raw_market_prices"
        )
        self._deliver(self.spark.sql(self.options.statement))

    def replay(self) -> None:
        """Rebuild a lost store from the request log and the feed."""
        downloads = read_landed(self.spark, "downloads", self.options.downloads)
        replay.replay(downloads, self._feed, self._store)

    def build_models(self) -> None:
        """Write the star schema, price panel, monthly bars and return summary."""
        prices = read_prices(self.spark, self.options.store)
        folder = self.options.models
        securities = read_landed(self.spark, "securities", self.options.securities)
        build_star(prices, securities, folder)
        models.write_price_panel(prices, f"{folder}/price_panel")
        models.write_monthly_bars(prices, f"{folder}/monthly_bars")
        models.write_return_rollup(prices, securities, f"{folder}/return_rollup")

    def refresh_warehouse(self) -> None:
        """Load prices, indicators and fundamentals, then build, test and publish the mart."""
        data = DataFolder(self.spark, self.options.data)
        figures = map(data.read, ("econ_observations", "company_facts"))
        warehouse = Warehouse(self._store, self.options.models)
        warehouse.refresh(data.active_securities, data.feed, *figures, self._window)

    def follow(self) -> None:
        """Keep a live table up to date from the files that land in a folder of tables."""
        live_table, sources = _LIVE_TABLES[self.options.name]
        streams = map(DataFolder(self.spark, self.options.data).stream, sources)
        table = live_table(self.spark, self.options.table)
        table.follow(*streams, Runner(self.options.every)).awaitTermination()

    def query(self) -> None:
        """Run a named query on a folder of tables."""
        self._deliver(QUERIES[self.options.name](self.spark, self.options.data))

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)

    @property
    def _universe(self) -> Universe:
        if self.options.tickers:
            return self.options.tickers
        return read_universe(self.spark, self.options.securities)

    @property
    def _feed(self) -> DataFrame:
        return read_landed(self.spark, "price_feed", self.options.feed)

    @property
    def _store(self) -> PriceStore:
        return PriceStore(self.spark, self.options.store)

    @property
    def _window(self) -> RunWindow:
        return RunWindow(self.options.history_start, self.options.run_date)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if a batch was rejected or a source refused."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    try:
        options.run(Commands(build_session(), options))
    except BatchRejected as rejection:
        log.error("Rejected by rule %d: %s", rejection.rule.number, rejection)
        return 1
    except MissingColumns as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    universe = argparse.ArgumentParser(add_help=False)
    either = universe.add_mutually_exclusive_group(required=True)
    either.add_argument("--tickers", nargs="+", help="symbols in list order")
    either.add_argument(
        "--securities", help="Parquet table whose active tickers are taken"
    )
    history = argparse.ArgumentParser(add_help=False)
    history.add_argument(
        "--history-start", type=date.fromisoformat, default=HISTORY_START
    )
    window = argparse.ArgumentParser(add_help=False, parents=[history])
    window.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="exclusive; default today",
    )
    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )

    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run, locations: Sequence[str], *shared) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, parents=shared)
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return command

    daily = add(Commands.ingest, ["feed", "store"], universe, window)
    daily.add_argument(
        "--coverage", help="table of stored spans that spares planning a full scan"
    )
    add(
        Commands.ingest_or_quarantine, ["feed", "store", "quarantine"], universe, window
    )
    add(Commands.nightly, ["feed", "store", "returns"], universe, window)
    add(Commands.validate, ["feed"], universe)
    add(Commands.ingest_files, ["files", "store", "rejects"])
    stream = add(Commands.ingest_stream, ["feed", "store", "quarantine"], history, pace)
    stream.add_argument("--files-per-batch", type=int)
    add(Commands.ingest_indicators, ["landed", "tables"])
    add(Commands.ingest_fundamentals, ["landed", "tables"])
    add(Commands.merge_revisions, ["feed", "store"], window)
    add(Commands.repair_gaps, ["feed", "store"], window)
    add(Commands.compact, ["store"])
    add(Commands.adopt, ["existing", "store"])
    add(Commands.list_unused, ["store"])
    add(Commands.sql, ["store"], output).add_argument("statement")
    add(Commands.replay, ["downloads", "feed", "store"])
    add(Commands.build_models, ["store", "securities", "models"])
    add(Commands.refresh_warehouse, ["data", "store", "models"], window)
    add(Commands.follow, ["data", "table"], pace).add_argument(
        "name", choices=_LIVE_TABLES
    )
    query = add(Commands.query, ["data"], output)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    return parser
