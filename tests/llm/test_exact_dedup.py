"""Test tree-merge exact deduplication against a reference that groups by normalized text."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.support import collect, documents, edge_case_documents
from tests.support import assert_same_rows, physical_plan
from treadline.llm import exact_dedup
from treadline.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_copies,
    merge_runs,
)
from treadline.sources.scratch import materialize


def normalize_text(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_force_duplicates(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize_text(text)].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                sha256(text.encode()).hexdigest(),
            )
            for doc_id in ids
        ]
    return expected


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 8), (7, 2), (20, 3)])
def test_duplicate_groups_are_independent_of_partitioning_and_fan_in(
    spark, partitions, fan_in
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aA \t\n\v\f\r \x1c", k=rng.randrange(5)))
        for _ in range(2000)
    ] + ["hot"] * 1000
    rows = list(zip(rng.sample(range(-1000, 9000), len(texts)), texts))
    result_df = find_exact_copies(
        documents(spark, rows).repartition(partitions), fan_in=fan_in
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert_same_rows(result_df, brute_force_duplicates(rows))


def test_each_round_shuffles_once_and_merges_sorted_runs(spark):
    entries_df = spark.range(1000).selectExpr(
        "struct(id) AS key",
        "unhex(sha2(string(id % 10), 256)) AS digest",
        "0 AS witness",
        "int(id % 27) AS holder",
    )
    merged_df = merge_runs(entries_df, fan_in=3)
    plan = physical_plan(merged_df)
    assert (
        plan.lower().count("exchange shufflepartitionid") == 3
        and "HashAggregate" not in plan
    )
    assert_same_rows(
        merged_df.select("first.id", "copies"),
        [(first_id, 100) for first_id in range(10)],
    )


def test_deduplicates_edge_case_documents(spark):
    rows = [*edge_case_documents(), (None, "one"), (9, "x" * 199_999 + "y")]
    assert_same_rows(
        find_exact_copies(documents(spark, rows)), brute_force_duplicates(rows)
    )
    deduplicated_rows = collect(
        drop_exact_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_rows, set(rows) - {(2, ""), (None, None), (None, "one")}
    )


@pytest.mark.parametrize(("repeated", "is_sorted"), [([], False), ([(1, "a")], True)])
def test_retained_texts_are_shuffled_once_and_sorted_only_for_duplicate_rows(
    spark, repeated, is_sorted
):
    deduplicated_df = drop_exact_duplicates(
        materialize(documents(spark, [(1, "a"), (2, "a"), (3, "b"), *repeated]))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    plan = physical_plan(deduplicated_df)
    assert ("SortAggregate" in plan) == is_sorted
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1


def test_empty_input(spark):
    assert (
        find_exact_copies(documents(spark)).isEmpty()
        and drop_exact_duplicates(documents(spark)).isEmpty()
    )


def test_digest_collisions_are_resolved_or_raise(spark, monkeypatch):
    def colliding_digests(text):
        return lit(b"same").alias("digest"), length(text).alias("witness")

    monkeypatch.setattr(exact_dedup, "_digests", colliding_digests)
    result_df = find_exact_copies(documents(spark, [(1, "a"), (2, "bb"), (3, "a")]))
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])
    with pytest.raises(DigestCollisionError):
        find_exact_copies(documents(spark, [(1, "a"), (2, "b")]))
