"""Byte-level BPE encoding and decoding, with the same results as the ``tokenizers`` library.

Texts are split at forced token boundaries (see :mod:`treadline.llm.fragments`). Fragments are independent, so a
task deduplicates each batch's fragments, encodes them with vectorized merges, and concatenates the results.
No shuffle is required.

Token ids are ``array<int>`` or *packed*: a binary of little-endian uint32 values, the format that trainers read.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from treadline.llm.arrays import TextBuffer, prefix_sums
from treadline.llm.documents import sanitize_text
from treadline.llm.fragments import split_fragments
from treadline.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary, pair_key
from treadline.llm.workers import make_arrow_udf

BYTES_PER_ID = 4

# Vectorized merging is quadratic in fragment length, so longer fragments are merged with a heap.
_MAX_VECTORIZED_LENGTH = 64


def encode_texts(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    text_column: str = "text",
    output: str = "ids",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text and add its token ids as ``output``, replacing any column of that name.

    Null and empty texts produce no ids, and texts are never truncated. Special tokens found in a text map to their
    ids, but none are inserted. Rows are encoded independently, so duplicates remain and empty input stays empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer))

    def encode(column: pa.Array) -> pa.Array:
        texts = TextBuffer.of(column)
        ids = pa.concat_arrays(
            [encode_batch(texts[chunk], vocabulary.value) for chunk in texts.balanced()]
        )
        return _pack_ids(ids) if packed else ids

    encode_udf = make_arrow_udf(
        docs.sparkSession, encode, "binary" if packed else "array<int>"
    )
    return docs.withColumn(output, encode_udf(sanitize_text(text_column)))


def decode_ids(
    df: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    ids_column: str = "ids",
    output: str = "text",
) -> DataFrame:
    """Decode packed or unpacked token ids into the ``output`` column, replacing any column of that name.

    Special tokens are included in the text. Null input decodes to an empty string, and null or unknown ids are
    skipped. Invalid UTF-8 bytes, such as at the end of a truncated sequence, become U+FFFD.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary.read(tokenizer))

    def decode(column: pa.Array) -> pa.Array:
        return decode_batch(
            column if pa.types.is_list(column.type) else _unpack_ids(column),
            vocabulary.value,
        )

    return df.withColumn(
        output, make_arrow_udf(df.sparkSession, decode, "string")(col(ids_column))
    )


def encode_batch(texts: TextBuffer, vocabulary: Vocabulary) -> pa.ListArray:
    fragments = split_fragments(texts, vocabulary)
    unique_fragments, inverse_indices = fragments.distinct()
    encoded = _encode_fragments(unique_fragments, vocabulary).take(inverse_indices)
    first_fragment_indices = np.searchsorted(fragments.offsets, texts.offsets)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(first_fragment_indices), encoded.values
    )


def decode_batch(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    tokens = TextBuffer.of(
        vocabulary.tokens.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b"")
    )
    first_token_indices = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
    byte_strings = (
        TextBuffer(tokens.data, tokens.offsets[first_token_indices])
        .to_arrow()
        .to_pylist()
    )
    return pa.array([raw.decode(errors="replace") for raw in byte_strings], pa.string())


def _encode_fragments(fragments: TextBuffer, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode fragments from their byte ids. Results are written at each fragment's offset; unused slots stay -1."""
    starts = fragments.offsets[:-1]
    lengths = np.diff(fragments.offsets)
    byte_ids = vocabulary.byte_ids[fragments.data]
    out = np.full(len(fragments.data), -1, np.int32)

    special_idx = pc.index_in(
        fragments.to_arrow(), pa.array(list(vocabulary.special_ids), pa.large_binary())
    )
    is_special = special_idx.is_valid().to_numpy(zero_copy_only=False)
    out[starts[is_special]] = np.array(list(vocabulary.special_ids.values()))[
        special_idx.drop_null().to_numpy()
    ]
    lengths[is_special] = 0

    is_long = lengths > _MAX_VECTORIZED_LENGTH
    for start, length in zip(starts[is_long], lengths[is_long]):
        ids = _merge_by_heap(byte_ids[start : start + length], vocabulary)
        out[start : start + len(ids)] = ids
    _merge_vectorized(byte_ids, starts[~is_long], lengths[~is_long], vocabulary, out)
    return pa.ListArray.from_arrays(
        prefix_sums(out >= 0)[fragments.offsets].astype(np.int32), out[out >= 0]
    )


def _merge_vectorized(
    byte_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    out: np.ndarray,
) -> None:
    """Merge the lowest-rank pair in all fragments of one length, then batch them with those one id shorter."""
    max_width = lengths.max(initial=1)
    ids = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width), np.uint32)
    active_starts = starts[:0]
    for width in range(max_width, 0, -1):
        new_starts = starts[lengths == width]
        new_ids = byte_ids[new_starts[:, None] + np.arange(width)]
        # Store each id's merge rank with its right neighbor. The last id is paired with -1, which never merges.
        right_ids = np.pad(new_ids[:, 1:], ((0, 0), (0, 1)), constant_values=-1)
        ids = np.concatenate([ids, new_ids])
        ranks = np.concatenate([ranks, vocabulary.ranks(new_ids, right_ids)])
        active_starts = np.concatenate([active_starts, new_starts])

        merge_pos = ranks.argmin(axis=1)
        best_ranks = ranks[np.arange(len(ids)), merge_pos]
        can_merge = best_ranks < len(vocabulary.merges)
        out[active_starts[~can_merge, None] + np.arange(width)] = ids[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        active_starts = active_starts[can_merge]
        merge_pos = merge_pos[can_merge]
        row_idx = np.arange(can_merge.sum())
        ids = ids[keep_mask].reshape(len(row_idx), width - 1)
        ranks = ranks[keep_mask].reshape(len(row_idx), width - 1)
        ids[row_idx, merge_pos] = vocabulary.merged_ids[best_ranks[can_merge]]
        for pos in (np.maximum(merge_pos - 1, 0), merge_pos):
            next_ids = np.where(
                pos + 2 < width, ids[row_idx, np.minimum(pos + 1, width - 2)], -1
            )
            ranks[row_idx, pos] = vocabulary.ranks(ids[row_idx, pos], next_ids)


def _merge_by_heap(byte_ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Merge one long fragment using a linked list with -1 sentinels: lowest rank first, then leftmost."""
    ids = [-1, *byte_ids.tolist(), -1]
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))
    ranks = vocabulary.ranks(byte_ids[:-1], byte_ids[1:]).tolist()
    heap = sorted(
        (rank, left)
        for left, rank in enumerate(ranks, 1)
        if rank < len(vocabulary.merges)
    )
    merge_keys = vocabulary.merges.to_numpy()
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_pos[left]
        if merge_keys[rank] == pair_key(ids[left], ids[right]):
            ids[left], ids[right] = int(vocabulary.merged_ids[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (key := pair_key(ids[pos], ids[next_pos[pos]])) in vocabulary.merges:
                    heapq.heappush(heap, (vocabulary.merges.get_loc(key), pos))
    return [token_id for token_id in ids if token_id >= 0]


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return (
        TextBuffer(data, BYTES_PER_ID * ids.offsets.to_numpy().astype(np.int64))
        .to_arrow()
        .cast(pa.binary())
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    buffer = TextBuffer.of(packed.fill_null(b""))
    return pa.ListArray.from_arrays(
        (buffer.offsets // BYTES_PER_ID).astype(np.int32), buffer.data.view("<i4")
    )
