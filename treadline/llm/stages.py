"""Pipeline stages from raw documents to training sequences. Each takes a session, documents and the corpus directory.

Documents have nullable ``doc_id`` and ``text`` columns; null text is treated as empty. Every stage except the last
preserves the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from treadline.llm.corpus import corpus_job, is_held_out, read_table, spread
from treadline.llm.exact_dedup import drop_exact_duplicates
from treadline.llm.packing import split_into_pieces, pack_pieces
from treadline.llm.quality import QualityClassifier
from treadline.llm.simhash import drop_near_duplicates
from treadline.llm.substring_dedup import keep_unrepeated_text


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit the classifier on ``docs`` and the quality labels in ``data_dir``, excluding the holdout set."""
    return QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))
    )


@corpus_job
def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with at least a 50% probability of being high quality, or all of them if there are no labels.

    Rows with identical text, including duplicate rows, are kept or dropped together.
    """
    return train_quality_classifier(spark, docs, data_dir).keep_good(spread(docs))


@corpus_job
def deduplicate_exactly(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


@corpus_job
def deduplicate_nearly(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@corpus_job
def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, dropping fully duplicated documents.

    ``n_chars`` is updated for modified texts. Duplicate rows count as one document and get the same removals.
    """
    return keep_unrepeated_text(docs)


@corpus_job
def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, splitting them into pieces as needed.

    Return one row per piece with its position, packed ``ids`` and their checksum, ready for ``assemble_sequences``.
    Every row of ``docs`` is packed, including duplicate and empty documents.
    """
    return pack_pieces(split_into_pieces(spread(docs))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )
