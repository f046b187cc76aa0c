from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from barwright.plans.ingest import ingest
from barwright.runtime.files import SharedPath
from barwright.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from barwright.schemas import STORED_BAR
from barwright.tables.price_store import PriceStore, read_prices
from tests.rows import (
    RUN_WINDOW,
    make_bar,
    make_date,
    make_feed_df,
    make_prices_df,
    values,
    write_parquet,
)


def test_missing_table_is_empty_but_corrupt_table_raises(spark, store):
    assert not store.exists() and store.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        read_prices(spark, store.location)
    Path(store.location).mkdir()
    # Simulate a corrupt Parquet file.
    (Path(store.location) / "part-0.parquet").write_text("this is not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read().collect()


def test_writes_to_copy_do_not_modify_original(spark, store, tmp_path):
    path = tmp_path / "original.parquet"
    write_parquet(path, [make_bar("A", 0)], STORED_BAR)
    original = PriceStore(spark, str(path))
    original_bytes = path.read_bytes()
    store.copy_from(original)
    store.append(make_prices_df(spark, make_bar("A", 1)))
    store.upsert(make_prices_df(spark, make_bar("A", 0, 20.0)))
    second_copy = PriceStore(spark, str(tmp_path / "second"))
    second_copy.copy_from(store)
    assert values(second_copy.read(), "date", "close") == [
        (make_date(0), 20.0),
        (make_date(1), 10.0),
    ]
    assert path.read_bytes() == original_bytes


def test_plain_parquet_can_be_copied_but_rejects_writes(spark, store, tmp_path):
    plain_store = PriceStore(spark, str(tmp_path / "plain"))
    make_prices_df(spark, make_bar("A", 0)).write.partitionBy("ticker").parquet(
        plain_store.location
    )
    batch = make_prices_df(spark, make_bar("A", 0, 20.0), make_bar("B", 0, 20.0))
    with pytest.raises(FileExistsError, match="plain Parquet"):
        plain_store.append_unseen(batch)
    store.copy_from(plain_store)
    store.append_unseen(batch)
    assert values(store.read(), "ticker", "close") == [("A", 10.0), ("B", 20.0)]
    assert (
        plain_store.read().count()
        == spark.read.parquet(plain_store.location).count()
        == 1
    )


def test_sql_queries_reflect_loads_from_any_writer(spark, store, tmp_path):
    store.expose("prices")
    for day in range(2):
        feed = make_feed_df(spark, make_bar("A", 0), make_bar("A", day))
        ingest(["A"], feed, PriceStore(spark, store.location), RUN_WINDOW)
        assert values(spark.sql("SELECT count(*), max(date) FROM prices")) == [
            (day + 1, make_date(day))
        ]
    PriceStore(spark, str(tmp_path / "other")).expose("prices")
    store.append(make_prices_df(spark, make_bar("B", 0)))
    assert spark.table("prices").isEmpty()


@pytest.mark.parametrize("write", ["append", "append_unseen", "overwrite", "upsert"])
def test_write_rejects_fractional_volume(spark, store, write):
    store.append(make_prices_df(spark, make_bar("A", 0)))
    with pytest.raises(Exception, match="64-bit integer"):
        getattr(store, write)(
            make_feed_df(spark, make_bar("A", 0), make_bar("A", 1, volume=1.5))
        )
    assert store.read().count() == 1


@pytest.mark.parametrize("write", ["append", "append_unseen", "overwrite", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    store.append(make_prices_df(spark, make_bar("A", 0)))
    batch = materialize(
        make_prices_df(spark, make_bar("A", 0, 20.0), make_bar("B", 400))
    )
    failing_expr = when(col("ticker") == "B", raise_error("stopped")).otherwise(
        col("close")
    )
    with pytest.raises(Exception, match="stopped"):
        getattr(store, write)(batch.withColumn("close", failing_expr))
    assert values(store.read(), "ticker", "close") == [("A", 10.0)]


def test_upsert_rewrites_only_files_with_matched_rows(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", 2)
    store = PriceStore(spark, str(tmp_path / "a store"))
    bars = [make_bar(ticker, day) for ticker in "ABCDEF" for day in (0, 1)] + [
        make_bar("C", 400)
    ]
    store.append(make_prices_df(spark, *bars).coalesce(1))
    original_files = set(Path(store.location).rglob("*.parquet"))
    original_snapshot = store.read()
    store.upsert(
        make_prices_df(spark, make_bar("C", 1, 20.0), make_bar("C", 400, 20.0))
    )
    new_files = set(Path(store.location).rglob("*.parquet")) - original_files
    assert (
        len(original_files) == 7
        and sum(pq.read_metadata(file).num_rows for file in new_files) == 3
    )
    assert values(original_snapshot, "close") == [(10,)] * 13

    unused_partition, unused_file = map(Path, store.unused_paths())
    assert unused_partition.name == "year=2022" and unused_file in original_files
    # Corrupt the replaced file so that any read that still opens it fails.
    unused_file.write_text("gone")
    store_copy = PriceStore(spark, str(tmp_path / "copy"))
    store_copy.copy_from(store)
    for table in (store, store_copy):
        assert table.read().count() == 13
        assert values(table.read().filter("close = 20"), "date") == [
            (make_date(1),),
            (make_date(400),),
        ]


def test_latest_version_is_found_after_each_commit(store):
    for expected_version in range(20):
        assert store.version().number == expected_version
        store.versions.publish_after(store.version())


def test_conflicting_concurrent_write_is_rejected(spark, store):
    def append_concurrently(_):
        store.append(make_prices_df(spark, make_bar("B", 0)))

    with pytest.raises(FileExistsError):
        store.overwrite(
            make_prices_df(spark, make_bar("A", 0)), check=append_concurrently
        )
    assert values(store.read(), "ticker") == [("B",)]


def test_large_store_scan_is_pruned_to_batch_key_range(spark, store, as_if_huge):
    store.append(
        make_prices_df(
            spark, *(make_bar(ticker, day) for ticker in "ABC" for day in range(10))
        )
    )
    batch = make_prices_df(spark, make_bar("A", 9), make_bar("B", 9), make_bar("B", 10))
    assert values(store.read_near(batch), "ticker", "date") == [
        ("A", make_date(9)),
        ("B", make_date(9)),
    ]
    assert values(store.append_unseen(batch), "ticker", "date") == [
        ("B", make_date(10))
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        files = [
            SharedPath(spark, name) for name in materialize(spark.range(3)).inputFiles()
        ]
        checkpoint_dir = SharedPath(spark, get_checkpoint_dir(spark)).absolute()
        assert all(
            file.exists() and file.absolute().startswith(checkpoint_dir)
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
