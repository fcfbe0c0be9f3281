"""Test k-d tree sharding: shard boundaries, balance under ties and skew, and output files."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day, expr, lit, octet_length

from tests.llm.support import collect, documents, edge_case_documents
from tests.support import assert_same_rows, collect_tuples
from treadline.llm.sharding import assign_shards, write_shards


def bytes_by_shard(rows) -> list[int]:
    """Return total bytes per shard from (shard, slot, size) rows, asserting that slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in rows:
        slots_by_shard[shard].append(slot)
        sizes[shard] += size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_grid_is_partitioned_into_quadrants_and_written_in_slot_order(spark, tmp_path):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "DATE '2024-01-01' + int(id DIV 20) AS day"
    )
    sharded_df = assign_shards(
        grid_df.withColumn("size", lit(10)), ["x", "day"], target_bytes=1000
    )
    bounds_df = sharded_df.groupBy("shard").agg(
        F.min("x"), F.max("x"), day(F.min("day")), day(F.max("day"))
    )
    assert_same_rows(
        bounds_df,
        [(0, 0, 9, 1, 10), (1, 0, 9, 11, 20), (2, 10, 19, 1, 10), (3, 10, 19, 11, 20)],
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(4):
        [shard_file] = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        shard_data = pq.read_table(shard_file).to_pydict()
        assert shard_data["slot"] == list(range(100)) and shard_data[
            "doc_id"
        ] == sorted(shard_data["doc_id"])


def test_median_is_weighted_by_bytes(spark):
    df = spark.range(100).selectExpr(
        "id AS doc_id", "exp(id / 2) AS x", "if(id < 10, 90, 10) AS size"
    )
    sharded_df = assign_shards(df, ["x"], shards=2)
    assert_same_rows(sharded_df.groupBy("shard").count(), [(0, 10), (1, 90)])


def test_hot_key_is_split_across_shards_while_small_groups_are_colocated(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id DIV 12) AS family"
    )
    df = df.selectExpr(
        "*",
        "concat('src', pmod(family, 3)) AS source",
        "100 + pmod(hash(family), 50) AS size",
    )
    sharded_df = assign_shards(df, ["source", "size"], shards=7, group_by=["family"])
    sharded_rows = collect_tuples(sharded_df.select("shard", "slot", "size", "family"))
    sizes = bytes_by_shard(row[:3] for row in sharded_rows)
    assert (
        len(sharded_rows) == 30_000
        and len(sizes) == 7
        and max(sizes) < 1.01 * min(sizes)
    )
    shards_per_group = Counter(
        group_key for _, group_key in {(row[0], row[3]) for row in sharded_rows}
    )
    assert shards_per_group.pop(-1) >= 3 and set(shards_per_group.values()) == {1}


def test_handles_edge_case_documents_and_more_shards_than_rows(spark):
    docs = documents(spark, edge_case_documents()).withColumns(
        {
            "size": octet_length("text"),
            "shard": lit("old"),
            "odd": expr("double(if(doc_id > 4, 'NaN', '-inf'))"),
        }
    )
    sharded_rows = collect(
        assign_shards(docs, ["size", "odd", "text"], shards=16),
        "shard",
        "slot",
        "size",
        "doc_id",
        "text",
    )
    assert len(bytes_by_shard(row[:3] for row in sharded_rows)) <= 16
    assert_same_rows([row[3:] for row in sharded_rows], edge_case_documents())


def test_empty_input(spark):
    docs = documents(spark).withColumn("size", lit(1))
    assert (
        assign_shards(docs, ["size"], shards=4).isEmpty()
        and assign_shards(docs, ["size"], target_bytes=9).isEmpty()
    )


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_rejects_missing_invalid_or_conflicting_shard_options(spark, options):
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark), ["doc_id"], **options)
