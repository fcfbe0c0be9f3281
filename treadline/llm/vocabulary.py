"""Locate tokenizer files and load a byte-level BPE vocabulary into lookup tables for encoding."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from treadline.llm.arrays import TextBuffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(tokenizer: str) -> Path:
    """Return the path of a tokenizer file. Bare file names are resolved against ``TOKENIZER_DIR``."""
    return (
        Path(tokenizer)
        if os.path.dirname(tokenizer)
        else Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    )


def pair_key(left, right):
    """Pack two adjacent token ids into one integer key. Works element-wise on arrays."""
    return left << 32 | right


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Its size depends only on the tokenizer file, so it is safe to broadcast."""

    # Lookups from token id to bytes, and from single byte to token id.
    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    # Pair keys of the merges in rank order, and the token id that each merge produces.
    merges: pd.Index
    merged_ids: np.ndarray
    # Entry 256 * a + b is true if no token contains byte a followed by byte b.
    forced_cuts: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def read(cls, tokenizer: str) -> Vocabulary:
        """Load a ``tokenizers`` file. Reject anything but plain byte-level BPE, as it would encode differently."""
        config = json.loads(tokenizer_path(tokenizer).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        to_latin1 = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(to_latin1).encode("latin-1", "replace")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

        token_buffer = TextBuffer.of(tokens)
        forced_cuts = np.ones(256 * 256, bool)
        forced_cuts[byte_pairs(token_buffer.data)[~token_buffer.edges()[1:-1]]] = False
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            tokens,
            np.array([token_to_id[char] for char in alphabet], np.int32),
            pd.Index(
                [
                    pair_key(token_to_id[left], token_to_id[right])
                    for left, right in merges
                ],
                np.int64,
            ),
            np.array([token_to_id[left + right] for left, right in merges], np.int32),
            forced_cuts,
            special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token id pair, or the maximum uint32 value if the pair never merges."""
        merge_ranks = self.merges.get_indexer(
            pair_key(left.astype(np.int64), right).ravel()
        )
        return merge_ranks.astype(np.uint32).reshape(left.shape)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes ``(a, b)`` as ``256 * a + b``."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _byte_alphabet() -> str:
    """Return the characters representing bytes 0 to 255: visible Latin-1 unchanged, the rest mapped from U+0100 up."""
    extra_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points))
        for byte in range(256)
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
