"""Tests for closed syncmer selection against a reference implementation, and for positional matching."""

from __future__ import annotations

import re
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect,
    documents,
    edge_case_documents,
    prose,
    random_words,
)
from tests.support import physical_plan
from treadline.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    add_fingerprints,
    anchors,
    fingerprint_similarity,
    matching_positions,
)


def closed_syncmers(units: list[str], k: int, s: int) -> list[int]:
    def signed_hash(substring: list[str]) -> int:
        return (
            reduce(
                lambda seed, unit: xxh64_intdigest(unit.encode(), seed), substring, 42
            )
            ^ 2**63
        )

    smer_hashes = [
        signed_hash(units[start : start + s]) for start in range(len(units) - s + 1)
    ]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(units) - k + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def compare_texts(spark, first: str, second: str):
    pair_df = spark.range(1).select(
        anchors(lit(first)).alias("a"), anchors(lit(second)).alias("b")
    )
    return pair_df.select(
        fingerprint_similarity(pair_df.a, pair_df.b),
        matching_positions(pair_df.a, pair_df.b),
    ).first()


@pytest.mark.parametrize(
    ("k", "s", "unit"), [(5, 2, WORD_PATTERN), (12, 4, CHARACTER_PATTERN)]
)
def test_anchors_match_reference_closed_syncmers(spark, k, s, unit):
    rows = [
        row
        for row in edge_case_documents()
        if unit == WORD_PATTERN or len(row[1] or "") < 1000
    ] + [(9, "a " * 30)]
    result = add_fingerprints(documents(spark, rows), k=k, s=s, unit=unit)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result))
    actual = collect(result, "text", "anchors")
    hashes = {}
    assert len(actual) == len(rows)
    for text, fingerprint in actual:
        units = re.findall(unit, text or "", re.ASCII)
        positions, expected = [
            anchor % 2**32 for anchor in fingerprint
        ], closed_syncmers(units, k, s)
        assert positions == (expected or [0])
        assert all(
            current - previous <= k - s for previous, current in pairwise(positions)
        )
        for start, anchor in zip(expected, fingerprint):
            assert (
                hashes.setdefault(tuple(units[start : start + k]), anchor >> 32)
                == anchor >> 32
            )


def test_shared_passage_matches_at_its_offset_regardless_of_context(spark):
    passage = random_words(60, "shared")
    first = [*random_words(10, 1), *passage, *random_words(30, 2)]
    second = [*random_words(35, 3), *passage]
    similarity, matches = compare_texts(spark, " ".join(first), "\n".join(second))
    assert [tuple(match) for match in matches] == [
        (10 + pos, 35 + pos) for pos in closed_syncmers(passage, 5, 2)
    ]
    union_size = (
        len(closed_syncmers(first, 5, 2))
        + len(closed_syncmers(second, 5, 2))
        - len(matches)
    )
    assert similarity == len(matches) / union_size


def test_single_shifted_anchor_is_not_a_match(spark):
    text = random_words(60, "text")
    start = closed_syncmers(text, 5, 2)[3]
    assert tuple(
        compare_texts(
            spark,
            " ".join(text),
            " ".join([*random_words(40, 1), *text[start : start + 5]]),
        )
    ) == (0.0, [])


@pytest.mark.parametrize(
    "text",
    ["", "one", "a b " * 20, prose(200, 0)],
    ids=["empty", "short", "periodic", "prose"],
)
def test_similarity_is_one_for_identical_and_zero_for_unrelated_texts(spark, text):
    assert (
        compare_texts(spark, text, text)[0],
        compare_texts(spark, text, prose(100, 1))[0],
    ) == (1.0, 0.0)


def test_empty_input(spark):
    assert add_fingerprints(documents(spark)).isEmpty()
