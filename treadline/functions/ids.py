"""Identifiers and deterministic value selection for generated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    get,
    greatest,
    length,
    lit,
    lpad,
    md5,
    substring,
)


def format_padded_id(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` followed by ``number`` zero-padded to ``width`` digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def stable_hash(text: Column) -> Column:
    """Return the first 60 bits of the text's MD5 as a non-negative integer that is reproducible across tools."""
    return conv(substring(md5(text), 1, 15), 16, 10).cast("bigint")


def pick_round_robin(index: Column, choices: Sequence[object]) -> Column:
    """Return the element of ``choices`` at ``index % len(choices)``."""
    return get(lit(list(choices)), (index % len(choices)).cast("int"))
