"""Tests for encoding, decoding and token counting against the reference tokenizer libraries."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    collect,
    documents,
    load_reference_tokenizer,
    edge_case_documents,
    edge_case_texts,
)
from tests.support import assert_same_rows, physical_plan
from treadline.llm.arrays import TextBuffer
from treadline.llm.bpe import decode_ids, encode_batch, encode_texts
from treadline.llm.fragments import split_fragments
from treadline.llm.token_counts import SplitMode, TokenCounter, count_tokens
from treadline.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary, tokenizer_path


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(DEFAULT_TOKENIZER)


def reference_token_ids(texts, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_path(name))).encode(
            texts
        )
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_encoding_matches_reference_for_edge_cases_and_long_runs(vocabulary):
    rng = random.Random(0)
    long_runs = [
        "".join(rng.choices(alphabet, k=5000))
        for alphabet in ("ACGT", "thein", "0123456789", "-=*", "\n")
    ]
    texts = [
        *edge_case_texts(20_000),
        *long_runs,
        *("a" * length for length in range(130)),
    ]
    assert encode_batch(
        TextBuffer.of(pa.array(texts)), vocabulary
    ).to_pylist() == reference_token_ids(texts)


def test_encoding_matches_reference_across_unicode_ranges(vocabulary):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x20000, 7),
        *range(0x20000, 0x110000, 997),
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1  {chr(code_point)}"
        for code_point in code_points
    ]
    assert encode_batch(
        TextBuffer.of(pa.array(texts)), vocabulary
    ).to_pylist() == reference_token_ids(texts)


def test_splits_word_at_byte_pair_absent_from_all_tokens(vocabulary):
    assert not any(b"qz" in token for token in vocabulary.tokens.to_pylist())
    fragments = split_fragments(
        TextBuffer.of(pa.array(["the iraqzone<|endoftext|>"])), vocabulary
    )
    assert fragments.to_arrow().to_pylist() == [
        b"the",
        b" iraq",
        b"zone",
        b"<|endoftext|>",
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, packed):
    rows = edge_case_documents()
    result = decode_ids(
        encode_texts(documents(spark, rows), packed=packed), output="decoded"
    )
    assert "Exchange" not in physical_plan(result)
    ids = reference_token_ids(text for _, text in rows)
    ids = (
        [struct.pack(f"<{len(sequence)}I", *sequence) for sequence in ids]
        if packed
        else ids
    )
    expected = [
        (doc_id, sequence, text or "") for (doc_id, text), sequence in zip(rows, ids)
    ]
    assert_same_rows(collect(result, "doc_id", "ids", "decoded"), expected)


def test_decoding_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(0)
    tokenizer = load_reference_tokenizer()
    sequences = [
        rng.choices([*range(94, 256), 262, 50256, 60000], k=rng.randrange(8))
        for _ in range(3000)
    ]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]
    expected += [(None, ""), ([None, -1, 262], " the")]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array([ids for ids, _ in expected], pa.list_(pa.int64()))})
    )
    assert_same_rows(decode_ids(ids_df), expected)


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read("word_bpe_49k.json")


@pytest.mark.parametrize(
    ("name", "splitting"),
    [
        (DEFAULT_TOKENIZER, SplitMode.KEEP_SPACE),
        ("word_bpe_49k.json", SplitMode.KEEP_SPACE),
        ("piece_bpe_32k.model", SplitMode.DROP_SPACE),
    ],
)
def test_splitting_preserves_token_counts(spark, name, splitting):
    path = tokenizer_path(name)
    assert TokenCounter(path.read_bytes(), path.suffix, 1000).splitting is splitting
    rows = [*edge_case_documents(), *enumerate(edge_case_texts(5000))]
    expected = [
        (doc_id, len(ids))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids((text for _, text in rows), name)
        )
    ]
    counts_df = count_tokens(documents(spark, rows), name, batch_bytes=1000)
    assert_same_rows(collect(counts_df, "doc_id", "n_tokens"), expected)


def test_counter_disables_splitting_for_multiword_tokens_and_ignores_truncation_and_padding():
    tokenizer = load_reference_tokenizer()
    tokenizer.add_tokens(["tread depth"])
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    counter = TokenCounter(tokenizer.to_str().encode(), ".json", 1000)
    assert counter.splitting is SplitMode.NEVER
    assert counter.count(
        TextBuffer.of(pa.array(["tread depth is the same"]))
    ).tolist() == [4]


def test_batches_are_balanced_by_byte_size_not_row_count():
    texts = TextBuffer.of(pa.array(["x" * 100] * 9 + ["x"] * 900))
    assert [len(texts[batch].data) for batch in texts.balanced(301)] == [300] * 6


def test_empty_input(spark):
    assert (
        decode_ids(encode_texts(documents(spark))).collect()
        == count_tokens(documents(spark)).collect()
        == []
    )
