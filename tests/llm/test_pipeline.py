"""Test the corpus pipeline end to end, with each stage reading the previous stage's output."""

from __future__ import annotations

import re
from importlib import resources

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    make_documents_table,
    collect,
    edge_case_documents,
    prose,
    random_words,
)
from tests.llm.test_packing import count_sequences
from tests.support import assert_same_rows, collect_tuples


def write_corpus(corpus_dir, rows, quality: dict[int, int]) -> str:
    docs = make_documents_table(rows)
    lengths = pc.utf8_length(docs["text"]).cast(pa.int64())
    pq.write_table(
        docs.append_column("n_chars", lengths), corpus_dir / "documents.parquet"
    )
    labels = {
        "doc_id": pa.array(list(quality), pa.int64()),
        "quality": pa.array(list(quality.values()), pa.int32()),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_its_injected_spam_or_duplicates(spark, tmp_path):
    clean_texts = {100 + n: prose(5 + 10 * n, n) for n in range(100)}
    # Synthetic spam.
    spam_texts = {
        300 + n: "!!! ".join(random_words(20 + 10 * n, -n)) for n in range(40)
    }
    duplicate_texts = {
        400: clean_texts[150].replace(" ", "\n"),
        401: clean_texts[199].replace("t", "T", 5),
        402: f"{prose(300, 'own')} {' '.join(clean_texts[160].split()[100:170])}",
    }
    quality = dict.fromkeys(clean_texts, 1) | dict.fromkeys(list(spam_texts)[:30], 0)
    corpus_dir = write_corpus(
        tmp_path, (clean_texts | spam_texts | duplicate_texts).items(), quality
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected = clean_texts | duplicate_texts
    for (name, stage), dropped_id in zip(
        corpus_pipeline.STAGES, [None, 400, 401, None]
    ):
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        expected.pop(dropped_id, None)
        if name == "substring_dedup":
            expected[402] = prose(300, "own") + " "
        assert docs.dtypes == expected_dtypes
        assert_same_rows(
            collect(docs, "doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in expected.items()],
        )
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir),
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir),
    )


def test_pipeline_handles_edge_case_documents(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, edge_case_documents(), {})
    )
    assert (
        count_sequences(
            collect_tuples(pieces_df.select("sequence_id", "offset", "length")), 2048
        )
        > 100
    )
    expected_ids = [1, 4, None, None, 5, 6, 6, -7, 2**62 + 1, 8]
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []


def test_readme_example_runs(spark, small_dir, tmp_path):
    readme = (
        resources.files("treadline.llm")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        example.replace("/data/corpus", small_dir).replace(
            "/data/shards", str(tmp_path / "out")
        ),
        {"spark": spark},
    )
    assert pc.max(pq.read_table(tmp_path / "out")["size"]).as_py() == 4 * 2048
