"""Strict casting of strings to the declared column types."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Spark's casts also accept whitespace, exponents, signs and partial dates, so validate the format first.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    "int": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": _DAY,
    "timestamp_ntz": _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null for malformed, invalid or out-of-range values."""
    if data_type == "string":
        return text
    pattern = _PATTERNS_BY_TYPE[data_type.partition("(")[0]]
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def any_cast_failed(raw_columns: Mapping[str, Column]) -> Column:
    """Return whether any named column is null even though its raw value is not."""
    return reduce(
        or_, (raw.isNotNull() & col(name).isNull() for name, raw in raw_columns.items())
    )
