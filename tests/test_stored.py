"""Tests that stored tables stay consistent across updates, replays and interrupted writes."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, make_dataframe, physical_plan, records
from treadline.plans.queries import dim_customer
from treadline.sources import scratch
from treadline.sources.schemas import TIRE_TELEMETRY, TableSchema
from treadline.sources.stored import ProgressMarker, StoredTable
from treadline.sources.tables import Tables, Warehouse

STOCK = TableSchema("stock", {"item": "string", "units": "int"}, partitioned_by="item")


@pytest.fixture
def stock(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), STOCK, max_folders=2)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from an item-to-units mapping. Null units mark a delete."""

    def build_df(units_by_item: dict):
        values = ", ".join(
            f"({item!r}, {units})".replace("None", "NULL")
            for item, units in units_by_item.items()
        )
        return spark.sql(
            f"SELECT *, units IS NULL AS _deleted FROM VALUES {values} AS stock(item, units)"
        )

    return build_df


def test_new_table_is_empty(stock):
    assert not stock.exists()
    assert stock.read().columns == STOCK.columns and stock.read().isEmpty()


def test_random_writes_match_reference_dict(stock, rows):
    rng, expected = random.Random(0), {}
    for step in range(8):
        changes = {
            item: step
            for item in rng.sample([None, *[f"{n % 3}-item{n}" for n in range(9)]], 4)
        }
        if step % 4 == 1:
            stock.insert_missing(rows(changes))
            expected = {**changes, **expected}
        else:
            changes[rng.choice(list(changes))] = None
            stock.upsert(rows(changes))
            expected.update(changes)
        assert_same_rows(
            stock.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert "Join" not in physical_plan(stock.read())


def test_writes_rewrite_only_affected_partitions_and_compact_appends(stock, rows):
    stock.replace(rows({"a-item1": 1, "b-item1": 1}))
    initial_files = set(stock.read().inputFiles())
    for i in range(2, 8):
        stock.insert_missing(rows({f"b-item{i}": i}))
        assert len(stock.read().inputFiles()) <= 3
    stock.upsert(rows({"b-item1": None}))
    current_files = set(stock.read().inputFiles())
    assert (
        len(current_files) == 2
        and len(current_files & initial_files) == 1
        and stock.read().count() == 7
    )
    unused_folders = stock.unused_folders()
    assert len(unused_folders) == 7 and not any(
        folder in file for folder in unused_folders for file in current_files
    )


def test_replacing_table_from_itself_preserves_read_snapshot(stock, rows):
    stock.replace(rows({"a": 1}))
    snapshot_df = stock.read()
    stock.replace(snapshot_df.selectExpr("item", "units + 1 AS units"))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(stock.read(), [("a", 2)])
    assert len(stock.unused_folders()) == 1


def test_replayed_write_is_skipped(spark, tmp_path, stock, rows):
    stock.upsert(rows({"a": 1}), ProgressMarker("stock-feed", 7))
    reopened = StoredTable(spark, str(tmp_path), STOCK)
    assert_same_rows(
        reopened.upsert(rows({"a": 99}), ProgressMarker("stock-feed", 7)),
        [("a", 1, False)],
    )
    assert (
        reopened.progress("stock-feed"),
        reopened.progress("other"),
        len(reopened.history()),
    ) == (7, None, 1)


@pytest.mark.parametrize(
    "mark",
    [
        ProgressMarker("feed", 6, "stream"),
        ProgressMarker("feed", 7, "other"),
        ProgressMarker("feed", 8, "other"),
    ],
)
def test_progress_marker_from_reset_or_stale_checkpoint_is_rejected(stock, rows, mark):
    stock.upsert(rows({"a": 1}), ProgressMarker("feed", 7, "stream"))
    with pytest.raises(RuntimeError, match="was reset"):
        stock.upsert(rows({"b": 2}), mark)


def test_interrupted_write_is_not_visible(stock, rows, stops):
    stock.replace(rows({"a": 1}))
    with stops.at(Path(stock.path)):
        stock.replace(rows({"b": 2}))
    stock.upsert(rows({"c": 3}))
    assert_same_rows(stock.read(), [("a", 1), ("c", 3)])
    assert_same_rows(stock.rows_of(stock.history()[0]), [("a", 1, False)])


def test_commit_is_rejected_after_concurrent_write(
    spark, tmp_path, stock, rows, monkeypatch
):
    staged_commit = stock.stage(rows({"a": 1}))
    StoredTable(spark, str(tmp_path), STOCK).replace(rows({"b": 2}))
    with pytest.raises(RuntimeError, match="another writer"):
        stock.commit(staged_commit)
    # A writer that loses the race just after its version check still cannot commit the same version.
    monkeypatch.setattr(stock, "check_is_next", lambda commit: None)
    with pytest.raises(FileExistsError, match="another writer"):
        stock.commit(staged_commit)
    assert_same_rows(stock.read(), [("b", 2)])


def test_write_with_missing_column_is_rejected(stock, rows):
    with pytest.raises(ValueError, match="units"):
        stock.replace(rows({"a": 1}).drop("units"))


def test_view_tracks_most_recently_published_table(spark, tmp_path, stock, rows):
    stock.publish("current_stock")
    StoredTable(spark, str(tmp_path), STOCK).replace(rows({"a": 1}))
    assert_same_rows(spark.table("current_stock"), [("a", 1)])
    StoredTable(spark, str(tmp_path / "other"), STOCK).publish("current_stock")
    stock.replace(rows({"a": 2}))
    assert spark.table("current_stock").isEmpty()


def test_incremental_writes_preserve_date_partitioning_and_pruning(spark, tmp_path):
    def make_readings(*rows):
        return make_dataframe(
            spark, "tire_telemetry", records("telemetry_id reading_ts", *rows)
        )

    initial_df = make_readings(
        ("a", "2024-03-01 23:59:59.999999"), ("b", "2024-03-02 00:00:00"), ("c", None)
    )
    Warehouse(spark, str(tmp_path), by_day=True).table(TIRE_TELEMETRY).replace(
        initial_df
    )
    table = Warehouse(spark, str(tmp_path)).table(TIRE_TELEMETRY)
    table.insert_missing(make_readings(("a", None), ("d", "2024-03-02 12:00:00")))
    table.upsert(make_readings(("b", "2024-03-05 00:00:00")))

    single_day_df = Tables(spark, str(tmp_path)).on_days(
        "tire_telemetry", date(2024, 3, 2), date(2024, 3, 2)
    )
    assert "PartitionFilters: [isnotnull(reading_date" in physical_plan(single_day_df)
    assert_same_rows(single_day_df, make_readings(("d", "2024-03-02 12:00:00")))
    assert_same_rows(
        table.read().select("telemetry_id"), [("a",), ("b",), ("c",), ("d",)]
    )
    rewritten_partitions = {
        file.parent.name
        for file in tmp_path.glob("tire_telemetry/*upsert*/*/*.parquet")
    }
    assert rewritten_partitions == {
        "reading_date=2024-03-02",
        "reading_date=2024-03-05",
    }


def test_only_jobs_apply_session_defaults_and_user_config_is_preserved(
    spark, small_dir
):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.unset(conf_key)
    Tables(session, small_dir)["products"]
    assert session.conf.get(conf_key, None) is None
    dim_customer(session, small_dir)
    assert session.conf.get(conf_key) == "true"
    session.conf.set(conf_key, "false")
    dim_customer(session, small_dir)
    assert session.conf.get(conf_key) == "false"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="products"):
        Tables(spark, str(tmp_path))["products"]


def test_staged_files_are_written_to_shared_folder_and_cleaned_up(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    with scratch.staged(spark.range(3), spark) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert (
            files
            and all(file.is_relative_to(shared_folder) for file in files)
            and staged_df.count() == 3
        )
    assert not any(file.exists() for file in files) and Path(shared_folder).exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
