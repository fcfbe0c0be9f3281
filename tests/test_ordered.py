"""Tests that ordered scans match a sequential reference, regardless of how rows are partitioned into slices."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from tests.support import assert_same_rows, physical_plan, collect_tuples
from treadline.operators.ordered import (
    MAX_SLICES,
    lead,
    forward_fill,
    prepare_ordered_rows,
    lag,
    row_number,
    running_sum,
)

SCHEMA = "key string, part int, id int, value int"


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row[:3]]


def skewed_rows(num_rows: int = 3000) -> list[tuple]:
    """Generate two hot keys (one null) and many small keys. Values are sparse, so some slices have only nulls."""
    rng = random.Random(num_rows)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"]),
            rng.choice([None, 1, 1, 1, rng.randrange(50)]),
            row_id,
            rng.randint(-9, 9) if rng.random() < 0.02 else None,
        )
        for row_id in rng.sample(range(num_rows), num_rows)
    ]


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        group, non_null_values, part_counts = list(group), [], Counter()
        ids = [None, *[row[2] for row in group], None]
        for row_num, row in enumerate(group, start=1):
            non_null_values += [] if row[3] is None else [row[3]]
            part_counts[row[1]] += 1
            running_values = (
                (sum(non_null_values), non_null_values[-1])
                if non_null_values
                else (None, None)
            )
            expected.append(
                (
                    *row,
                    row_num,
                    part_counts[row[1]],
                    *running_values,
                    ids[row_num - 1],
                    ids[row_num + 1],
                )
            )
    return expected


@pytest.mark.parametrize("slices", [1, 7, 128])
def test_window_functions_match_sequential_reference(spark, slices):
    rows = skewed_rows()
    scanned = prepare_ordered_rows(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["part", "id"], slices=slices
    ).scan(
        place=row_number(),
        in_part=row_number("part"),
        total=running_sum(col("value")),
        known=forward_fill(col("value")),
        before=lag(col("id")),
        after=lead(col("id")),
    )
    assert_same_rows(scanned.rows, compute_expected_rows(rows))


def test_chained_scans_with_max_slices(spark):
    num_rows = MAX_SLICES * 25
    df = spark.range(num_rows).select((col("id") * 7919 % num_rows).alias("n"))
    numbered = prepare_ordered_rows(df, [], ["n"], slices=MAX_SLICES).scan(
        place=row_number()
    )
    running_totals = numbered.scan(total=running_sum(col("place"))).rows
    assert (
        running_totals.where(
            "place = n + 1 AND 2 * total = place * (place + 1)"
        ).count()
        == num_rows
    )


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(40_000).select(
        when(col("id") % 2 == 0, -1).otherwise(col("id") % 997).alias("key"), "id"
    )
    numbered = prepare_ordered_rows(df, ["key"], ["id"]).scan(place=row_number()).rows
    partition_counts = numbered.groupBy(spark_partition_id()).agg(F.count("place"))
    num_tasks = spark.sparkContext.defaultParallelism
    assert (
        max(count for _, count in collect_tuples(partition_counts))
        < 2 * 40_000 / num_tasks
    )


def test_unskewed_keys_use_standard_window(spark):
    df = spark.range(40_000).select((col("id") % 997).alias("key"), "id")
    plan = physical_plan(
        prepare_ordered_rows(df, ["key"], ["id"]).scan(place=row_number()).rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("key", "value", "different"),
    [
        ("0", "greatest(id, 2999)", 3001),
        ("0", "id DIV 2", 3000),
        ("id DIV 4", "id DIV 2", 3000),
    ],
    ids=["one row very often", "a large key", "small keys"],
)
def test_distinct_option_deduplicates_regardless_of_skew(spark, key, value, different):
    df = spark.range(6000).selectExpr(f"string({key}) AS key", f"{value} AS id")
    for distinct, expected in ((True, different), (False, 6000)):
        numbered = (
            prepare_ordered_rows(df, ["key"], ["id"], distinct=distinct)
            .scan(place=row_number())
            .rows
        )
        key_stats = numbered.groupBy("key").agg(
            F.max("place"), count_distinct("place"), F.count("*")
        )
        assert collect_tuples(key_stats.groupBy().sum()) == [
            (expected, expected, expected)
        ]


def test_scan_rejects_partitioning_by_non_leading_sort_column(spark):
    ordered_rows = prepare_ordered_rows(
        spark.range(3).withColumn("other", col("id")), [], ["id", "other"]
    )
    with pytest.raises(ValueError, match="leading columns"):
        ordered_rows.scan(place=row_number("other"))
