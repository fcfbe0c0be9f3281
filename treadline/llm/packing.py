"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Spark computes a histogram of piece lengths. The plan built from it (see :mod:`treadline.llm.linear_grouping`) maps
each length and rank to a position, and Spark ranks the pieces within each length and joins them to the plan. This
packs the whole corpus globally while collecting only the histogram to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
)

from treadline.llm.bpe import BYTES_PER_ID, encode_texts
from treadline.llm.documents import wrap_rows, unwrap_rows
from treadline.llm.linear_grouping import Placement, plan_packing
from treadline.llm.vocabulary import DEFAULT_TOKENIZER
from treadline.operators.ordered import prepare_ordered_rows, row_number
from treadline.sources.scratch import materialize


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into rows of document id, zero-based ``piece``, ``start``, ``length`` and packed ``ids``.

    Each text is encoded in full and followed by ``eos_token_id``, so a null or empty text yields one token. A
    document longer than ``capacity`` is split so that the first piece holds the remainder and the rest are full.
    Null and duplicate document ids are preserved, and other columns are dropped.
    """
    texts = docs.select(id_column, text_column).toDF("id", "text")
    eos_bytes = lit(eos_token_id.to_bytes(BYTES_PER_ID, "little"))
    encoded = encode_texts(texts, tokenizer, packed=True).select(
        "id", concat("ids", eos_bytes).alias("ids")
    )
    num_tokens = (F.length("ids") / BYTES_PER_ID).cast("int")
    piece_ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    length = least("end", lit(capacity))
    start = col("end") - length
    return encoded.select(
        "*", posexplode_outer(piece_ends).alias("piece", "end")
    ).select(
        col("id").alias(id_column),
        "piece",
        start.cast("long").alias("start"),
        length.cast("long").alias("length"),
        substring("ids", start * BYTES_PER_ID + 1, length * BYTES_PER_ID).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    length_column: str = "length",
    order_by: Sequence[str] = ("doc_id", "piece"),
    groups: int = 512,
    small_fraction: float = 1 / 4,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its ``offset`` in that sequence, both zero-based with no gaps.

    Pieces longer than ``small_fraction`` of the capacity are rounded up within ``groups`` groups, which costs at
    most one extra sequence per ``groups`` such pieces. Equal-length pieces are assigned in ``order_by`` order, and
    duplicate rows each get their own position. Both columns are null for pieces with null or zero length. Raises
    ``ValueError`` if a piece exceeds the capacity. Empty input produces empty output.
    """
    # Materialize a unique row id as a tiebreaker, so duplicate rows keep the same order across task retries.
    helper_cols = {
        "length": col(length_column),
        "order": struct(*order_by),
        "copy": monotonically_increasing_id(),
    }
    rows = materialize(wrap_rows(pieces, **helper_cols))
    length_counts = (
        rows.where(col("length") > 0)
        .groupBy(least("length", lit(capacity + 1)))
        .count()
    )
    histogram = dict(length_counts.collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    placements = plan_packing(
        histogram, capacity, groups, int(small_fraction * capacity)
    )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in placements], schema)
    )
    ranked = (
        prepare_ordered_rows(rows.drop("row"), ["length"], ["order", "copy"])
        .scan(rank=row_number())
        .rows
    )
    relative_rank = col("rank") - 1 - col("first_rank")
    per_sequence = col("per_sequence")
    join_condition = (
        (ranked["length"] == plan["length"])
        & (relative_rank >= 0)
        & (relative_rank < col("pieces"))
    )
    # Broadcast the plan: it has only a few rows per length, regardless of the number of pieces.
    assignments = ranked.join(broadcast(plan), join_condition).select(
        "copy",
        (
            col("first_sequence") + call_function("div", relative_rank, per_sequence)
        ).alias("sequence_id"),
        (col("first_offset") + relative_rank % per_sequence * plan["length"]).alias(
            "offset"
        ),
    )
    # The full rows may be wide, so keep them out of the ranking and use a shuffle hash join to avoid sorting them.
    joined = rows.join(assignments.hint("shuffle_hash"), "copy", "left")
    return unwrap_rows(joined, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated packed ``ids`` and its pieces' start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
