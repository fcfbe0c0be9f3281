"""Tests that jobs sharing a warehouse match a fresh run, regardless of which jobs ran earlier."""

from __future__ import annotations

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_table_file,
    collect_tuples,
)
from treadline.catalog import jobs
from treadline.session import run_concurrently
from treadline.streaming.queries import stream_order_totals
from treadline.warehouse.queries import order_totals_update, warehouse_full_refresh

# Schedule from docs/operations.md. Jobs in the same step write to different tables and can run concurrently.
SCHEDULE = [
    ["warehouse_full_refresh"],
    [
        "calendar_extend",
        "customers_upsert",
        "telemetry_files_ingest",
        "order_totals_incremental",
    ],
    [
        "monthly_sales_incremental",
        "stream_telemetry_ingest",
        "stream_daily_store_sales",
        "stream_claim_rate",
    ],
    ["warehouse_daily_update"],
    ["fact_sales_store"],
]


def test_rerun_with_late_arriving_order_headers_matches_fresh_run(
    spark, tmp_path, awkward_rows, awkward_dir
):
    def run_schedule(data_dir: str, output_name: str) -> dict[str, list[tuple]]:
        def run_job(name: str) -> tuple[str, list[tuple]]:
            return name, collect_tuples(
                jobs()[name](spark, data_dir, str(tmp_path / output_name))
            )

        return dict(
            result
            for step in SCHEDULE
            for result in run_concurrently(spark, run_job, step)
        )

    def run_twice() -> dict[str, list[tuple]]:
        late_offsets = {
            name: len(awkward_rows[name]) // 2
            for name in ("sales_orders", "order_item_changes", "tire_telemetry")
        }
        for name, rows in awkward_rows.items():
            append_table_file(tmp_path / "data", name, rows[: late_offsets.get(name)])
        run_schedule(str(tmp_path / "data"), "used")
        for name, offset in late_offsets.items():
            append_table_file(tmp_path / "data", name, awkward_rows[name][offset:])
        return run_schedule(str(tmp_path / "data"), "used")

    actual, expected = run_concurrently(
        spark,
        lambda run: run(),
        [run_twice, lambda: run_schedule(awkward_dir, "fresh")],
    )
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def test_streamed_totals_stay_correct_after_full_refresh_and_repricing(
    spark, tmp_path, small_dir
):
    stream_order_totals(spark, small_dir, str(tmp_path))
    for batch_job in (warehouse_full_refresh, order_totals_update):
        batch_job(spark, small_dir, str(tmp_path))
        assert_matches_sql(
            stream_order_totals(spark, small_dir, str(tmp_path)),
            stream_order_totals,
            small_dir,
        )
