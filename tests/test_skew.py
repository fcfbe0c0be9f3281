"""Tests that a salted join returns the same rows as a regular join and balances them across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests.support import PLAIN_SHUFFLE_CONF, assert_same_rows, max_task_share, settings
from treadline.operators.skew import hot_key_threshold, salted_join


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows are identical and some others have a null key."""
    return spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, nullif(id % 501, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_despite_inaccurate_counts(rows, how):
    inaccurate_count = expr(
        "CASE key WHEN 1 THEN NULL WHEN 2 THEN -5 WHEN 3 THEN 9000 ELSE count END"
    )
    summary = (
        rows.groupBy("key")
        .count()
        .withColumn("count", inaccurate_count)
        .where("NOT key % 5 <=> 0")
    )
    assert_same_rows(
        salted_join(rows, summary, ["key"], "count", how),
        rows.join(summary, "key", how),
    )


def test_salted_join_distributes_identical_rows_across_tasks(spark, rows):
    summary = rows.groupBy("key").count()
    with settings(spark, PLAIN_SHUFFLE_CONF):
        assert max_task_share(rows.join(summary, "key")) >= 0.5
        assert max_task_share(salted_join(rows, summary, ["key"], "count")) < 0.2


def test_hot_key_threshold_is_a_quarter_of_rows_per_task(rows):
    assert (
        hot_key_threshold(rows.groupBy("key").count(), "count") <= 6000 // (4 * 8) + 1
    )


def test_salted_left_join_with_empty_summary_keeps_all_rows(rows):
    assert (
        salted_join(
            rows, rows.groupBy("key").count().limit(0), ["key"], "count", "left"
        ).count()
        == 6000
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full join"):
        salted_join(rows, rows.groupBy("key").count(), ["key"], "count", "full")
