"""End-to-end CLI tests, from argument parsing to printed or saved output."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from treadline import catalog, cli
from treadline.sales.queries import category_revenue_for_year


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test session and parses its output into rows of cells."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*arguments: object) -> list[list[str]]:
        cli.main([str(argument) for argument in arguments])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines]

    return run_cli


def test_metrics_and_sql_commands_query_demo_warehouse(run, tmp_path):
    counts = run(
        "demo",
        tmp_path,
        "--as-of",
        "2024-12-31",
        "--rows",
        "sales_orders=50",
        "tire_telemetry=10",
    )
    assert ["sales_orders", "50"] in counts and ["products", "40"] in counts
    by_region = run(
        "metrics",
        tmp_path,
        "distinct_orders",
        "--by",
        "region",
        "--where",
        "year=2022",
        "state=NY,IL",
    )
    # Orders are assigned to stores 2 to 51, of which 16 and 41 are in the Midwest region and match the state filter.
    assert by_region[:2] == [["region", "distinct_orders"], ["Midwest", "2"]]
    assert run(
        "sql", tmp_path, "SELECT count(DISTINCT order_id) AS n FROM sales_model"
    ) == [["n"], ["50"]]


def test_job_accepts_parameters_as_options_and_saves_result(
    spark, run, tmp_path, small_dir
):
    run(
        "category_revenue_for_year",
        small_dir,
        "--year",
        2023,
        "--save",
        tmp_path / "result",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        category_revenue_for_year(spark, small_dir, 2023),
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["metrics", "{}", "profit"], "unknown metric"),
        (["fact_sales", "{}"], "holds no table"),
        (["stream_claim_rate", "{}"], "to read as a stream"),
        (["demo", "{}", "--rows", "tires=5"], "row counts can be set for"),
        (["metrics", "{}", "total_units", "--where", "year"], "expected NAME=VALUE"),
    ],
)
def test_invalid_input_exits_with_error_message(
    run, capsys, tmp_path, arguments, message
):
    with pytest.raises(SystemExit, match="2"):
        run(*[argument.format(tmp_path) for argument in arguments])
    assert message in capsys.readouterr().err


def test_save_does_not_overwrite_existing_directory(run, capsys, tmp_path, small_dir):
    with pytest.raises(SystemExit, match="2"):
        run("dim_customer", small_dir, "--save", tmp_path)
    assert "already exists" in capsys.readouterr().err


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("--help")
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())
