"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition produces a sorted run of distinct digests, each with its first document and a count. Every
round merges groups of ``fan_in`` runs. A merged run is not collected into one partition: it is range-partitioned
by digest across the partitions of its inputs (the ``holder`` column). Each partition therefore exchanges data with
only ``fan_in`` peers per round, and its size does not grow between rounds. A text has one entry per run regardless
of its duplicate count, and the join that assigns duplicates to their groups is salted to handle skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from treadline.llm.documents import (
    document_key,
    join_to_texts,
    keep_first_per_group,
    sanitize_text,
)
from treadline.operators.skew import salted_join
from treadline.sources.scratch import materialize

# Match every whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


class DigestCollisionError(RuntimeError):
    """Raised when different texts share a digest and checksum, so one would be dropped as a duplicate."""


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes an empty string."""
    return regexp_replace(sanitize_text(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalized text.

    Texts of any length are duplicates if they are identical after :func:`normalize_whitespace`, so null and empty
    texts form one group. Each group keeps its smallest id, or a null id only if there is no other. Rows with the
    same id and text each count toward ``group_size`` and get the same result. Other columns are ignored, and empty
    input produces empty output.

    Every merge verifies that entries with the same digest also match on length and a second, independent hash. With
    ``compare_texts``, all duplicates are also compared byte for byte, at the cost of another scan of the texts.
    """
    assignments = _mark_duplicates(docs, id_column, text_column, fan_in, compare_texts)
    return assignments.select(
        col("key.id").alias(id_column),
        col("first.id").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("key") == col("first")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return exactly one unchanged row from each group found by :func:`find_exact_copies`."""
    return keep_first_per_group(
        docs,
        _mark_duplicates(docs, id_column, text_column, fan_in, compare_texts),
        id_column,
        text_column,
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return the smallest key (``first``) and the row count (``copies``) for each ``digest`` and ``witness``."""
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    num_runs = (entries.agg(F.max("holder")).first()[0] or 0) + 1
    radices = []
    while math.prod(radices) < num_runs:
        radices.append(min(fan_in, math.ceil(num_runs / math.prod(radices))))

    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    merged = _merge_entries(
        entries.withColumns({"first": col("key"), "copies": lit(1)})
    )
    width = 1
    for radix in radices:
        width *= radix
        partition_id = (
            col("holder")
            - col("holder") % width
            + shiftright(digest_prefix * width, 32)
        )
        shuffled = merged.withColumn(
            "holder", partition_id.cast("int")
        ).repartitionById(math.prod(radices), "holder")
        merged = _merge_entries(shuffled)
    return merged.drop("holder")


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge each partition's entries into one run. Spark uses sort-based aggregation for the minimum of a struct."""
    grouped = entries.groupBy("digest", "witness", "holder")
    return grouped.agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def _mark_duplicates(
    docs: DataFrame, id_column: str, text_column: str, fan_in: int, compare_texts: bool
) -> DataFrame:
    texts = docs.select(
        document_key(col(id_column), col(text_column)), text_column
    ).toDF("key", "text")
    normalized = texts.withColumn("text", normalize_whitespace("text"))
    entries = materialize(
        normalized.select(
            "key", *_digests(col("text")), spark_partition_id().alias("holder")
        )
    )
    duplicate_groups = materialize(merge_runs(entries, fan_in).where(col("copies") > 1))
    assignments = salted_join(
        entries.drop("holder"),
        duplicate_groups,
        ["digest", "witness"],
        "copies",
        "left",
    )
    if compare_texts:
        _check_digest_collisions(
            texts,
            assignments.where(col("copies") > 1).select("key", "digest", "witness"),
        )
    singleton_defaults = {
        "first": coalesce("first", "key"),
        "copies": coalesce("copies", lit(1)),
    }
    return assignments.withColumns(singleton_defaults)


def _digests(text: Column) -> tuple[Column, Column]:
    checksum = struct(octet_length(text).alias("bytes"), xxhash64(text).alias("hash"))
    return unhex(sha2(text, 256)).alias("digest"), checksum.alias("witness")


def _check_digest_collisions(texts: DataFrame, copies: DataFrame) -> None:
    variants = join_to_texts(texts, materialize(copies.distinct()))
    variants = variants.select(
        "digest", "witness", normalize_whitespace("text")
    ).distinct()
    collision = (
        variants.groupBy("digest", "witness")
        .count()
        .agg(F.max(when(col("count") > 1, F.hex("digest"))))
    )
    if digest := collision.first()[0]:
        raise DigestCollisionError(f"different texts share the digest {digest}")
