"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tests.support import connect_duckdb
from treadline import session
from treadline.catalog import equivalent_sql, jobs, get_job_summary

ROOT = Path(__file__).parents[1]


def test_every_job_is_listed_with_its_summary_and_columns(empty_dir):
    text = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    rows = dict(re.findall(r"^\| `(\w+)` \| (.*)$", text, re.MULTILINE))
    assert rows.keys() == jobs().keys()
    with connect_duckdb(empty_dir) as connection:
        for name, job in jobs().items():
            assert rows[name].startswith(get_job_summary(job))
            if equivalent_sql(job):
                assert rows[name].endswith(
                    f"| {', '.join(connection.sql(equivalent_sql(job)).columns)} |"
                )


def test_readme_example_runs(spark, small_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    [example] = re.findall(
        r"```python\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    exec(
        example.replace("/data/landing", small_dir).replace(
            "/data/warehouse", str(tmp_path)
        ),
        {},
    )
    assert "days_since_purchase" in capsys.readouterr().out
