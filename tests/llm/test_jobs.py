"""Test each corpus job on a full sample dataset against SQL, the reference tokenizer or a brute-force result."""

from __future__ import annotations

import math
import struct
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import load_reference_tokenizer, read_texts
from tests.llm.test_packing import count_sequences
from tests.llm.test_sharding import bytes_by_shard
from tests.llm.test_simhash import brute_force_near_duplicates
from tests.support import assert_same_rows, collect_tuples
from treadline.catalog import equivalent_sql
from treadline.llm import queries


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_texts(sample_dir)


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    encodings = load_reference_tokenizer().encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    "job", [queries.url_verdicts, queries.exact_copies], ids=lambda job: job.__name__
)
def test_jobs_match_equivalent_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("pages", "documents"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(equivalent_sql(job))
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(Path(sample_dir) / "labels.parquet")
    quality = dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))
    scores = collect_tuples(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (crc32(b"%d" % doc_id) % 3 == 1) for doc_id, held_out, *_ in scores
    )
    is_correct = [
        predicted == quality[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in quality
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)

    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir) / "documents.parquet")
    pq.write_table(
        labels.filter([crc32(b"%d" % doc_id) % 3 != 1 for doc_id in quality]),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_token_round_trip(spark, sample_dir, texts, token_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, texts, token_ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_packed_sequence_count_is_near_lower_bound(spark, sample_dir, token_ids):
    pieces = collect_tuples(queries.packed_pieces(spark, sample_dir))
    for doc_id, _, start, length, checksum, *_ in pieces:
        assert checksum == crc32(
            packed([*token_ids[doc_id], 0][start : start + length])
        )
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece[3] for piece in pieces) == total_tokens
    assert count_sequences(
        [(*piece[5:], piece[3]) for piece in pieces], 2048
    ) <= 1.005 * math.ceil(total_tokens / 2048)


def test_shard_sizes_differ_by_less_than_largest_document(spark, sample_dir, texts):
    sharded_rows = collect_tuples(queries.document_shards(spark, sample_dir))
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    sizes = bytes_by_shard((*row[4:6], row[1]) for row in sharded_rows)
    assert len(sizes) == 16 and max(sizes) - min(sizes) < max(
        row[1] for row in sharded_rows
    )
    assert len({(texts[row[0]], row[4]) for row in sharded_rows}) == len(
        set(texts.values())
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_near_duplicates(
            list(texts.items())
        )
    ]
    assert_same_rows(queries.near_copies(spark, sample_dir), expected)
