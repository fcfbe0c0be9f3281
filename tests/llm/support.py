"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from treadline.llm.vocabulary import DEFAULT_TOKENIZER, tokenizer_path

Document = tuple[int | None, str | None]

# Column names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    "key",
    "row",
    "first",
    "digest",
    "scope",
    "ranges",
    "cut",
    "rank",
    "at",
    "weight",
    "id",
    "_slice",
)


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    syllables = [
        "ta",
        "re",
        "mo",
        "ki",
        "sun",
        "é",
        "the",
        "ing",
        "lo",
        "va",
        "on",
        "ß",
        "pre",
        "ul",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def edge_case_documents() -> list[Document]:
    """Return documents with null IDs, null, empty, blank and very long texts, duplicates, and one ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (None, prose(70, "no id")),
        (None, prose(70, "no id either")),
        (None, None),
        *[(5, prose(80, "repeated"))] * 3,
        (6, prose(60, "one text")),
        (6, prose(60, "another text")),
        (-7, "日本語のテキスト 😀 a\0b  c <|endoftext|> it's"),
        (2**62 + 1, prose(150_000, "very long")),
        (8, "x" * 200_000),
    ]


def make_documents_table(rows: Iterable[Document]) -> pa.Table:
    rows = list(rows)
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return pa.table(
        columns
        | {name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[Document] = ()) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CLASHING_NAMES`` columns, each set to its own name."""
    return spark.createDataFrame(make_documents_table(rows))


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the ``CLASHING_NAMES`` columns are unchanged, then return the given columns as row tuples."""
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CLASHING_NAMES)
    return list(zip(*(table[name].to_pylist() for name in columns)))


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


def edge_case_texts(count: int) -> list[str]:
    """Generate random strings from fragments that tokenizers handle as special cases."""
    fragments = [
        "'",
        "s",
        "t",
        "re",
        "ll",
        "a",
        "the",
        "1",
        "23",
        "½",
        "!",
        "é",
        "é",
        "日本",
        "да",
        "😀",
        "\0",
        "▁",
    ]
    fragments += [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        " ",
        "\u3000",
        "<|endoftext|>",
        "<|",
    ]
    rng = random.Random(0)
    return [
        "".join(rng.choices([*fragments, "=" * 70, "ab" * 50], k=rng.randrange(10)))
        for _ in range(count)
    ]
