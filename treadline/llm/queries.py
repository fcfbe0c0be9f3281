"""Jobs that run on a corpus directory. Each applies one operator to a full table and returns row-level results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from treadline.llm.bpe import BYTES_PER_ID, decode_ids, encode_texts
from treadline.llm.corpus import corpus_job, is_held_out, read_table, spread
from treadline.llm.documents import sanitize_text
from treadline.llm.exact_dedup import find_exact_copies
from treadline.llm.packing import split_into_pieces, pack_pieces
from treadline.llm.sharding import assign_shards
from treadline.llm.simhash import find_near_copies
from treadline.llm.stages import train_quality_classifier
from treadline.llm.token_counts import count_tokens
from treadline.llm.url_filter import apply_url_rules, build_rule_table
from treadline.llm.vocabulary import DEFAULT_TOKENIZER
from treadline.sources.scratch import materialize


@corpus_job
def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ("com/", "www.example.com/en/"),
    block: Sequence[str] = ("example.com/en/", "net/es/", "net/fr/"),
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        build_rule_table(spark, allow, block),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


@corpus_job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels of two thirds of the ids, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_classifier(spark, docs, data_dir).score(spread(docs))
    held_out = is_held_out(col("doc_id"))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


@corpus_job
def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, hashing the token ids and decoded text to compare runs and tokenizers."""
    encoded = encode_texts(
        spread(read_table(spark, data_dir, "documents")), tokenizer, packed=True
    )
    return decode_ids(encoded, tokenizer, output="decoded").select(
        "doc_id",
        (length("ids") / BYTES_PER_ID).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@corpus_job
def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's token ``limit``."""
    return count_tokens(
        spread(read_table(spark, data_dir, "documents")), tokenizer
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


@corpus_job
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into a near-minimal number of 2,048-token sequences, splitting only oversized documents.

    Returns only the layout, with each piece's token ids replaced by a checksum.
    """
    pieces = split_into_pieces(spread(read_table(spark, data_dir, "documents")))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


@corpus_job
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates by mapping each document to the first with the same text, up to whitespace differences."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


@corpus_job
def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates as connected components of SimHash fingerprints within ``max_distance`` bits."""
    docs = spread(read_table(spark, data_dir, "documents"))
    clustered = find_near_copies(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return clustered.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


@corpus_job
def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Partition documents into shards of nearly equal byte size, keyed on size, writing system and checksum.

    All three keys derive from the text, so duplicates share a shard unless there are enough of them to cause skew.
    """
    text = sanitize_text("text")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        ((octet_length(text) + 1) / (length(text) + 1)).alias("bytes_per_character"),
    )
    sharded = assign_shards(
        materialize(doc_stats),
        ["size", "bytes_per_character", "text_crc32"],
        shards=shards,
    )
    null_shard = lit(None).cast("int")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        null_shard.alias("grown_shard"),
    )
