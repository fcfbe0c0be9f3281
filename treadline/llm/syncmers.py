"""Document fingerprinting with closed syncmers (Edgar, PeerJ 2021), using only built-in SQL functions.

A k-mer is ``k`` consecutive units (words or characters) of a text. It is a closed syncmer if its first or last s-mer
(substring of ``s`` units) has the minimum hash. Selection depends only on the k-mer itself, so an edit affects only
the k-mers that overlap it, and any ``k - s`` consecutive k-mers contain an anchor. Fingerprints are compared by the
positions of their shared anchors.

An anchor is packed into a bigint: the k-mer's hash in the high 32 bits and its start position in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    concat,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from treadline.llm.documents import sanitize_text

# Kana and Han are written without spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[^\s\u3040-\u9fff]+|\S"
CHARACTER_PATTERN = r"(?s)."

_POSITION_MASK = 2**32 - 1
_LAST_POSITION = 2**31 - 1


def add_fingerprints(
    docs: DataFrame,
    text_column: str = "text",
    output_column: str = "anchors",
    k: int = 5,
    s: int = 2,
    unit: str = WORD_PATTERN,
) -> DataFrame:
    """Add or replace ``output_column`` with the :func:`anchors` of each full text.

    Rows are processed independently, so duplicates are preserved and empty input produces empty output.
    """
    return docs.withColumn(output_column, anchors(text_column, k, s, unit))


def anchors(
    text: Column | str, k: int = 5, s: int = 2, unit: str = WORD_PATTERN
) -> Column:
    """Return the text's closed syncmers, ordered by position. ``unit`` is a regex that matches one unit.

    A k-mer is also selected if its first or last s-mer ties with an interior one for the minimum hash. A text too
    short to contain a syncmer, including an empty or null text, gets a single anchor covering all its units.
    """
    if not 0 < s < k - 1:
        raise ValueError("a k-mer needs at least three inner substrings: 0 < s < k - 1")
    last_offset = k - s

    def extract_syncmers(units: Column) -> Column:
        def hash_smer(start: Column) -> Column:
            return xxhash64(*[units[start + offset] for offset in range(s)])

        def select_anchors(smer_hashes: Column) -> Column:
            def is_closed(start: Column) -> Column:
                interior_min = array_min(
                    array(
                        *[
                            smer_hashes[start + offset]
                            for offset in range(1, last_offset)
                        ]
                    )
                )
                return (
                    least(smer_hashes[start], smer_hashes[start + last_offset])
                    <= interior_min
                )

            def build_anchor(start: Column) -> Column:
                covering_hashes = [
                    smer_hashes[start + offset]
                    for offset in (*range(0, last_offset, s), last_offset)
                ]
                return _pack_long(F.hash(*covering_hashes), start)

            return transform(
                F.filter(_window_starts(units, k), is_closed), build_anchor
            )

        syncmers = _let(transform(_window_starts(units, s), hash_smer), select_anchors)
        fallback = array(_pack_long(F.hash(units), lit(0)))
        return _let(
            syncmers,
            lambda selected: when(size(selected) > 0, selected).otherwise(fallback),
        )

    return _let(regexp_extract_all(sanitize_text(text), lit(unit), 0), extract_syncmers)


def matching_positions(left: Column, right: Column) -> Column:
    """Return the matches between two fingerprints as ``position`` in ``left`` and ``other_position`` in ``right``.

    Only the first occurrence of each k-mer is used. A shared k-mer matches if its position shift is zero or equals
    that of another shared k-mer. Otherwise it is discarded as a spurious match.
    """

    def unpack_match(match: Column) -> Column:
        return struct(
            _low_bits(match).alias("position"),
            (_low_bits(match) + _high_bits(match)).alias("other_position"),
        )

    return sort_array(transform(_find_matches(left, right), unpack_match))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of all distinct k-mers that match by position: 1 for identical texts, 0 for unrelated."""
    kmers = array_union(transform(left, _high_bits), transform(right, _high_bits))
    return size(_find_matches(left, right)) / size(kmers)


def _find_matches(left: Column, right: Column) -> Column:
    """Return non-spurious matches, packed with the shift in the high bits and the ``left`` position in the low bits."""
    # Map left positions to the lower half of the range in reverse order, and right positions to the upper half,
    # so that a shared k-mer's first occurrences on both sides are adjacent after sorting.
    tagged_anchors = concat(
        transform(left, lambda anchor: anchor.bitwiseXOR(_LAST_POSITION)),
        transform(right, lambda anchor: anchor.bitwiseOR(_LAST_POSITION + 1)),
    )

    def find_candidates(merged: Column) -> Column:
        def is_shared_kmer(index: Column) -> Column:
            return (
                shiftrightunsigned(merged[index].bitwiseXOR(merged[index + 1]), 31) == 1
            )

        def pack_match(index: Column) -> Column:
            position = _LAST_POSITION - _low_bits(merged[index])
            return _pack_long(
                merged[index + 1].bitwiseAND(_LAST_POSITION) - position, position
            )

        return sort_array(
            transform(F.filter(_window_starts(merged, 2), is_shared_kmer), pack_match)
        )

    def drop_spurious_matches(matches: Column) -> Column:
        def has_support(match: Column, index: Column) -> Column:
            return _high_bits(match).isin(
                0,
                _high_bits(get(matches, index - 1)),
                _high_bits(get(matches, index + 1)),
            )

        return F.filter(matches, has_support)

    return _let(
        _let(sort_array(tagged_anchors), find_candidates), drop_spurious_matches
    )


def _window_starts(values: Column, width: int) -> Column:
    """Return the start index of every sliding window of ``width`` values."""
    return when(
        size(values) >= width, sequence(lit(0), size(values) - width)
    ).otherwise(array())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def _pack_long(high: Column, low: Column) -> Column:
    return shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def _high_bits(packed: Column) -> Column:
    return shiftright(packed, 32)


def _low_bits(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)
