"""Find token boundaries that a byte-level BPE tokenizer produces regardless of which merges it applies."""

from __future__ import annotations

import re
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from treadline.llm.arrays import TextBuffer
from treadline.llm.vocabulary import Vocabulary, byte_pairs

_LETTER, _DIGIT, _SYMBOL, _SPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_fragments(texts: TextBuffer, vocabulary: Vocabulary) -> TextBuffer:
    """Split texts into fragments that can be encoded independently without changing the token ids.

    Two adjacent bytes that never appear together in a vocabulary token cannot be merged, which forces a boundary.
    Texts are also split at the pre-tokenizer's word boundaries and around special tokens.
    """
    special_spans = _find_special_token_spans(texts, vocabulary)
    segment_edges = texts.edges()
    segment_edges[[offset for span in special_spans for offset in span]] = True
    boundaries = _word_boundaries(texts.data, segment_edges)
    boundaries[1:-1] |= vocabulary.forced_cuts[byte_pairs(texts.data)]
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    return TextBuffer(texts.data, np.flatnonzero(boundaries))


def _find_special_token_spans(
    texts: TextBuffer, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    content = texts.data.tobytes()
    found_tokens = sorted(
        (token for token in vocabulary.special_ids if token in content),
        key=len,
        reverse=True,
    )
    if not found_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
    return [
        match.span()
        for bounds in pairwise(texts.offsets.tolist())
        for match in pattern.finditer(content, *bounds)
    ]


def _word_boundaries(data: np.ndarray, segment_edges: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer splits, treating each segment separately.

    A word is a run of letters, digits or symbols with an optional leading space, a run of whitespace, or an
    apostrophe followed by an English contraction suffix.
    """
    byte_classes = _classify_bytes(data)
    boundaries = segment_edges.copy()
    boundaries[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    before_word = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~segment_edges[1:-1]
    )
    boundaries[before_word[data[before_word] == ord(" ")] + 1] = False
    while (is_continuation := data[before_word] & 0xC0 == 0x80).any():
        before_word -= is_continuation
    boundaries[before_word] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~segment_edges[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. The input must be valid UTF-8."""
    byte_classes = np.array(
        [_classify_code_point(byte % 128) for byte in range(256)], np.uint8
    )[data]
    non_ascii = np.flatnonzero(data >= 128)
    code_points, inverse = np.unique(
        np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"),
        return_inverse=True,
    )
    char_classes = np.array(
        [_classify_code_point(code_point) for code_point in code_points.tolist()],
        np.uint8,
    )
    byte_classes[non_ascii] = char_classes[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing the pre-tokenizer, since its Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
    return next(
        (
            char_class
            for char_class, char in samples.items()
            if len(split(char + chr(code_point))) == 1
        ),
        _SPACE,
    )
