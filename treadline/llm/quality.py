"""Classify document quality with a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from treadline.llm.documents import sanitize_text
from treadline.llm.network import Network
from treadline.llm.random_indexing import WordVectors
from treadline.llm.workers import make_arrow_udf

# Floating-point error in matrix products varies with batch size. Round so that identical texts get the same score.
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_examples: int = 20_000,
        vectors: WordVectors | None = None,
    ) -> QualityClassifier:
        """Learn word vectors from all ``docs``, unless provided, and train the network on the labeled documents.

        Training uses at most ``max_examples`` documents, sampled by id hash; only their pooled vectors are
        collected to the driver. Labels are 1 for high quality and 0 for low quality. Null labels, null ids and
        labels with no matching document are ignored, and multiple labels for one id are averaged. If there are
        no labels, every score is 0.5.
        """
        vectors = vectors or WordVectors.learn(docs, text_column)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        def pool(column: pa.Array) -> pa.Array:
            return pa.array(
                list(broadcast_vectors.value.pool(column)), pa.list_(pa.float64())
            )

        texts = docs.select(
            col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        valid = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        ).dropna()
        mean_labels = (
            valid.groupBy("id")
            .agg(avg("label").alias("label"))
            .join(texts.select("id"), "id", "left_semi")
        )
        sampled_labels = (
            mean_labels.withColumn("draw", xxhash64("id"))
            .orderBy("draw")
            .limit(max_examples)
        )
        features = make_arrow_udf(docs.sparkSession, pool, "array<double>")(
            "text"
        ).alias("features")
        examples = texts.join(broadcast(sampled_labels), "id").select(
            "draw", features, "label"
        )
        # Reapply the limit because duplicate document ids can fan out in the join.
        sample = examples.orderBy("draw", "features").limit(max_examples).toArrow()
        feature_matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.pooled_width)
        )
        return cls(vectors, Network.fit(feature_matrix, sample["label"].to_numpy()))

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add or replace the ``output`` column with the probability that each document is high quality.

        The score depends only on the full text, with null treated as empty. Rows are scored independently, so
        duplicates are preserved and empty input produces empty output.
        """
        return docs.withColumn(output, self._probability(docs, text_column))

    def keep_good(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self._probability(docs, text_column) >= threshold)

    def _probability(self, docs: DataFrame, text_column: str) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def quality_score(column: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                np.round(
                    model.network.probabilities(model.vectors.pool(column)),
                    _SCORE_DIGITS,
                )
            )

        return make_arrow_udf(docs.sparkSession, quality_score, "double")(
            sanitize_text(text_column)
        )
