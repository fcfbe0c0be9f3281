"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get similar fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_digest

from treadline.llm.documents import document_key, keep_first_per_group, sanitize_text
from treadline.llm.gray_index import link_fingerprints
from treadline.llm.workers import make_arrow_udf
from treadline.operators.components import connected_components
from treadline.operators.skew import salted_join
from treadline.sources.scratch import materialize

_SEED = 42
# Small enough that per-batch bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 2**15


def find_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (the :func:`simhash` of its text, as a bigint) and ``component_id``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Null and empty texts have
    fingerprint 0 and are matched like any other text. Duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    marked_df = _mark_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return marked_df.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_copies` component, choosing the smallest id."""
    marked_df = _mark_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return keep_first_per_group(docs, marked_df, id_column, text_column)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of all shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words
    joined by spaces, and is counted once per occurrence. A text with fewer words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "big", signed=True
    )


def _mark_near_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its component as ``first``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle has at least one word, and a distance is not negative"
        )

    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts.cast(pa.binary())],
            pa.int64(),
        )

    fingerprints_df = materialize(
        docs.select(
            document_key(col(id_column), col(text_column)).alias("key"),
            make_arrow_udf(docs.sparkSession, fingerprint, "long")(
                sanitize_text(text_column)
            ).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members_df = materialize(components_df.join(distinct_df, "fingerprint"))
    stats_df = members_df.groupBy("component").agg(
        F.min("key").alias("leader"), count("*").alias("size")
    )
    labeled_df = salted_join(
        members_df, materialize(stats_df), ["component"], "size"
    ).select("fingerprint", "leader")
    first_key = coalesce("leader", "key").alias("first")
    first_keys_df = materialize(
        distinct_df.join(labeled_df, "fingerprint", "left").select(
            "fingerprint", "copies", first_key
        )
    )
    return salted_join(fingerprints_df, first_keys_df, ["fingerprint"], "copies")
