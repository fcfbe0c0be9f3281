"""Test word vectors, network training and calibration, and the quality classifier on edge-case input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect,
    documents,
    edge_case_documents,
    prose,
    random_words,
)
from treadline.llm.network import Network, fit_temperature
from treadline.llm.quality import QualityClassifier
from treadline.llm.random_indexing import WordVectors


def labels(spark, rows):
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    return spark.createDataFrame(
        pa.table(columns | {"quality": pa.array([row[1] for row in rows], pa.int32())})
    )


def junk(count: int, seed: object) -> str:
    """Generate ``count`` words of synthetic spam."""
    return "!!! ".join(random_words(count, seed))


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    sentences = [
        "the cat sleeps",
        "the dog sleeps",
        "a storm passes",
        "some rain falls",
    ]
    docs = documents(spark, enumerate(sentences * 20))
    vectors = WordVectors.learn(docs.repartition(5))
    assert np.array_equal(vectors.table, WordVectors.learn(docs.coalesce(1)).table)
    cat, dog, storm, unseen = vectors.pool(pa.array(["cat", "dog", "storm", "unseen"]))[
        :, : vectors.table.shape[1]
    ]
    assert (
        np.array_equal(cat, dog) and cat @ storm < 0.5 * cat @ cat and not unseen.any()
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    true_probabilities = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    network = Network.fit(
        features[:10_000],
        (rng.random(20_000) < true_probabilities)[:10_000].astype(float),
    )
    assert (
        np.abs(
            network.probabilities(features[10_000:]) - true_probabilities[10_000:]
        ).mean()
        < 0.03
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.06)


def test_handles_edge_case_documents_and_labels_with_capped_training_sample(
    spark, monkeypatch
):
    examples = [(100 + n, (prose if n % 2 else junk)(20 + n, n)) for n in range(200)]
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in examples] + [
        (None, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (999, 1),
    ]
    unlabelled = [
        (10, junk(50, "new")),
        (11, prose(50, "new")),
        (12, prose(50, "new") + junk(5000, "long tail")),
    ]
    docs = documents(spark, [*examples, *edge_case_documents(), *unlabelled])
    sample_sizes, original_fit = [], Network.fit
    monkeypatch.setattr(
        Network,
        "fit",
        lambda features, targets: sample_sizes.append(len(targets))
        or original_fit(features, targets),
    )
    classifier = QualityClassifier.fit(
        docs, labels(spark, label_rows), max_examples=150
    )

    scored = collect(classifier.score(docs), "doc_id", "text", "score")
    assert (
        sample_sizes == [150]
        and len(scored) == docs.count()
        and all(0 <= score <= 1 for *_, score in scored)
    )
    assert len({(text or "", score) for _, text, score in scored}) == len(
        {text or "" for _, text, _ in scored}
    )
    retained_ids = {
        doc_id for (doc_id,) in collect(classifier.keep_good(docs), "doc_id")
    }
    assert retained_ids == {
        doc_id for doc_id, _, score in scored if score >= 0.5
    } and retained_ids & {10, 11, 12} == {11}


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75)],
    ids=["no labels", "one class"],
)
def test_scores_are_constant_with_no_labels_or_single_class(spark, marks, score):
    docs = documents(spark, [(1, "a b"), (2, None), (3, "c")])
    assert (
        collect(QualityClassifier.fit(docs, labels(spark, marks)).score(docs), "score")
        == [(score,)] * 3
    )


def test_empty_input(spark):
    assert (
        QualityClassifier.fit(documents(spark), labels(spark, [(1, 1)]))
        .score(documents(spark))
        .collect()
        == []
    )
