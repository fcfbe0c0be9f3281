"""Token counts from the ``tokenizers`` and ``sentencepiece`` libraries. Only lengths leave the Python workers.

Texts are split at safe boundaries: lone spaces, which the tokenizer would never merge across. The different
pieces of an Arrow batch are then encoded in batches of equal bytes, so that the library's memory depends neither
on how long the texts are nor on how many, and a word that a batch repeats is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Sized
from enum import Enum, auto
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from treadline.llm.arrays import TextBuffer, prefix_sums
from treadline.llm.documents import sanitize_text
from treadline.llm.vocabulary import DEFAULT_TOKENIZER, tokenizer_path
from treadline.llm.workers import make_arrow_udf

# SentencePiece's sign for a space, and the first UTF-8 bytes of it and of all white space beyond ASCII.
_SPACE_MARKER = "▁"
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = (
    " It's one of the 1,024 naïve tests (in a row) , 3 4 ; 日本 語 \n\nand  so on . "
)


class SplitMode(Enum):
    """What becomes of the space at a safe boundary."""

    KEEP_SPACE = auto()
    # For tokenizers that put a space before every input themselves.
    DROP_SPACE = auto()
    # For tokenizers that may merge across spaces, and so have no safe boundary.
    NEVER = auto()


def count_tokens(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    text_column: str = "text",
    output: str = "n_tokens",
    batch_bytes: int = 64 * 1024,
) -> DataFrame:
    """Add the number of tokens in each whole text as ``output``, replacing any column of that name.

    ``tokenizer`` is a ``.json`` file of ``tokenizers`` or a ``.model`` of ``sentencepiece``. No begin or end token
    is counted, nothing is truncated or padded, and null and empty texts count 0. Rows are treated one by one, so
    repeated rows stay repeated and no rows give no rows.
    """
    path = tokenizer_path(tokenizer)
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(path.read_bytes(), path.suffix, batch_bytes)
    )

    def token_count(column: pa.Array) -> pa.Array:
        texts = TextBuffer.of(column)
        return pa.array(
            np.concatenate(
                [counter.value.count(texts[rows]) for rows in texts.balanced()]
            )
        )

    return docs.withColumn(
        output,
        make_arrow_udf(docs.sparkSession, token_count, "long")(
            sanitize_text(text_column)
        ),
    )


class TokenCounter:
    """Travels as the content of a tokenizer file, which each Python worker loads once."""

    def __init__(self, file: bytes, suffix: str, batch_bytes: int):
        if suffix not in (".json", ".model"):
            raise ValueError("a tokenizer file must end in .json or .model")
        self._file = file
        self._is_sentencepiece = suffix == ".model"
        self._batch_bytes = batch_bytes

    def count(
        self, texts: TextBuffer, splitting: SplitMode | None = None
    ) -> np.ndarray:
        pieces, first_pieces = _split_texts(texts, splitting or self.splitting)
        different, numbers = pieces.distinct()
        lengths = np.zeros(len(different), np.int64)
        for batch in different.balanced(self._batch_bytes):
            strings = (
                different[batch]
                .to_arrow()
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            lengths[batch] = list(map(len, self._encode(strings)))
        return np.diff(prefix_sums(lengths[numbers])[first_pieces])

    @cached_property
    def splitting(self) -> SplitMode:
        """Splitting is safe if no token spans a boundary and it leaves the counts of a sample as they are."""
        tokens = pa.array(
            [token.replace(_SPACE_MARKER, " ") for token in self._tokens()]
        )
        if len(_find_safe_boundaries(TextBuffer.of(tokens))):
            return SplitMode.NEVER
        sample = TextBuffer.of(
            pa.array([_PROBE_TEXT[:end] for end in range(len(_PROBE_TEXT) + 1)])
        )
        whole = self.count(sample, SplitMode.NEVER)
        return next(
            splitting
            for splitting in SplitMode
            if np.array_equal(self.count(sample, splitting), whole)
        )

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if self._is_sentencepiece:
            return SentencePieceProcessor(model_proto=self._file)
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = Tokenizer.from_buffer(self._file)
        library.no_truncation()
        library.no_padding()
        return library

    def _encode(self, strings: list[str]) -> list[Sized]:
        if self._is_sentencepiece:
            return self._library.encode(strings, num_threads=1)
        return self._library.encode_batch_fast(strings, add_special_tokens=False)

    def _tokens(self) -> list[str]:
        if self._is_sentencepiece:
            return self._library.id_to_piece(list(range(len(self._library))))
        alone = [[number] for number in range(self._library.get_vocab_size())]
        return self._library.decode_batch(alone, skip_special_tokens=False)


def _split_texts(
    texts: TextBuffer, splitting: SplitMode
) -> tuple[TextBuffer, np.ndarray]:
    """The pieces of the texts, and the number of each text's first piece."""
    if splitting is SplitMode.NEVER:
        return texts, np.arange(len(texts) + 1)
    spaces = _find_safe_boundaries(texts)
    cuts = texts.edges()
    cuts[spaces] = True
    offsets = np.flatnonzero(cuts)
    first_pieces = np.searchsorted(offsets, texts.offsets)
    if splitting is SplitMode.DROP_SPACE:
        return (
            TextBuffer(
                np.delete(texts.data, spaces),
                offsets - np.searchsorted(spaces, offsets),
            ),
            first_pieces,
        )
    return TextBuffer(texts.data, offsets), first_pieces


def _find_safe_boundaries(texts: TextBuffer) -> np.ndarray:
    """The safe boundaries: spaces inside a text that are sure to start a word and not to extend a run of spaces."""
    data, edges = texts.data, texts.edges()
    spaces = np.flatnonzero((data == ord(" ")) & ~edges[:-1] & ~edges[1:])
    before, after = data[spaces - 1], data[spaces + 1]
    is_lone = (np.minimum(before, after) > ord(" ")) & ~np.isin(
        after, _MULTIBYTE_SPACE_LEAD_BYTES
    )
    return spaces[is_lone & (before != _SPACE_MARKER.encode()[-1])]
