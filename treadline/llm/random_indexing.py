"""Learn word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000) and pool them per document.

Each word has a sparse random *index vector* with a few +1 and -1 entries. Its *context vector* is the sum of its
neighbors' index vectors across the corpus, so words used in similar contexts have high cosine similarity. Words are
hashed into a fixed number of buckets, which bounds the table size for any corpus. All sums use integer arithmetic,
so the vectors do not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treadline.llm.arrays import WHITESPACE, ByteSpans, TextBuffer
from treadline.llm.documents import sanitize_text
from treadline.llm.workers import map_partitions

# Treat runs of punctuation as separate words, because they are a strong signal of text quality.
_BYTE_KINDS = np.array(
    [
        0 if byte in WHITESPACE else 1 if byte >= 128 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)
_NONZEROS = 4
_UNIT = 127
# Lags at which word vectors are compared. Punctuation counts as a word, so a repeated word may only appear at lag 2.
_CONTEXT_DISTANCES = (1, 2)
# Pseudocount of zero vectors added to each mean, since estimates from short texts are unreliable.
_SMOOTHING_WORDS = 16


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one int8 vector of L2 norm 127 per hash bucket. Buckets unseen in the corpus are zero."""

    table: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        num_buckets: int = 2**15,
        dimensions: int = 64,
        seed: int = 0,
    ) -> WordVectors:
        """Aggregate context vectors across all documents. Each task shuffles at most ``num_buckets`` partial sums."""
        nonzero_dims = np.random.default_rng(seed).integers(
            dimensions, size=(_NONZEROS, num_buckets), dtype=np.int32
        )
        sum_columns = [f"sum_{dim}" for dim in range(dimensions)]

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_buckets, dimensions), np.int64)
            for texts in (TextBuffer.of(batch.column(0)) for batch in batches):
                for chunk in texts.balanced():
                    _add_context_vectors(sums, texts[chunk], nonzero_dims)
            used_buckets = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [used_buckets, *np.ascontiguousarray(sums[used_buckets].T)],
                ["word", *sum_columns],
            )

        schema = ", ".join(f"{name} long" for name in ["word", *sum_columns])
        partial_sums = map_partitions(
            docs.select(sanitize_text(text_column)), sum_contexts, schema
        )
        totals = partial_sums.groupBy("word").agg(*map(F.sum, sum_columns)).toArrow()
        contexts = np.zeros((num_buckets, dimensions))
        contexts[totals["word"].to_numpy()] = np.column_stack(totals.columns[1:])

        # Frequent words co-occur with every word. Project out that common component to keep the discriminative part.
        common = _l2_normalize(contexts.sum(axis=0))
        return cls(
            np.rint(
                _UNIT * _l2_normalize(contexts - np.outer(contexts @ common, common))
            ).astype(np.int8)
        )

    @property
    def pooled_width(self) -> int:
        return self.table.shape[1] + len(_CONTEXT_DISTANCES) + 2

    def pool(self, column: pa.Array) -> np.ndarray:
        """Return each text's features: mean word vector, its L2 norm, mean similarity per lag, and log word count."""
        texts = TextBuffer.of(column)
        return np.concatenate([self._pool(texts[chunk]) for chunk in texts.balanced()])

    def _pool(self, texts: TextBuffer) -> np.ndarray:
        words, buckets = _hash_words(texts, len(self.table))
        sums = np.zeros((len(texts), self.table.shape[1]))
        dot_sums = np.zeros((len(texts), len(_CONTEXT_DISTANCES)))
        for text_idx, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            vectors = self.table.take(buckets[start:end], axis=0)
            sums[text_idx] = vectors.sum(axis=0, dtype=np.int64)
            products = (
                np.multiply(vectors[lag:], vectors[:-lag], dtype=np.int16)
                for lag in _CONTEXT_DISTANCES
            )
            dot_sums[text_idx] = [product.sum(dtype=np.int64) for product in products]
        counts = np.diff(words.offsets)[:, None] + _SMOOTHING_WORDS
        means = sums / (_UNIT * counts)
        return np.column_stack(
            [
                means,
                np.linalg.norm(means, axis=1),
                dot_sums / (_UNIT**2 * counts),
                np.log(counts),
            ]
        )


def _add_context_vectors(
    sums: np.ndarray, texts: TextBuffer, nonzero_dims: np.ndarray
) -> None:
    """Add adjacent words' index vectors to each word's row of ``sums``. Rows of ``nonzero_dims`` alternate in sign."""
    words, buckets = _hash_words(texts, len(sums))
    is_same_text = np.diff(words.owners()) == 0
    left = buckets[:-1][is_same_text]
    right = buckets[1:][is_same_text]
    row_offsets = np.concatenate([left, right]) * sums.shape[1]
    neighbors = np.concatenate([right, left])
    for i, dims in enumerate(nonzero_dims):
        np.add.at(sums.reshape(-1), row_offsets + dims[neighbors], (-1) ** i)


def _hash_words(texts: TextBuffer, num_buckets: int) -> tuple[ByteSpans, np.ndarray]:
    words = texts.runs(_BYTE_KINDS)
    return words, (words.hashes(texts.data) % num_buckets).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
