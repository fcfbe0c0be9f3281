"""Parser for the JSON customer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    try_element_at,
    when,
    xxhash64,
)

from treadline.functions.parsing import any_cast_failed, strict_cast
from treadline.sources.schemas import CUSTOMERS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_customer_records(feed: DataFrame) -> DataFrame:
    """Parse ``payload`` into the customer schema's columns and add a rejection ``reason``.

    The reason is ``malformed``, ``missing_key`` or ``bad_value``, or null for a valid record. A missing
    field takes the column's default, whereas an explicit null stays null.
    """
    json_fields = col("members")
    raw_values = {
        name: try_element_at(json_fields, lit(name)) for name in CUSTOMERS.columns
    }
    for name, default in CUSTOMERS.defaults.items():
        raw_values[name] = when(
            map_contains_key(json_fields, name), raw_values[name]
        ).otherwise(lit(default))
    parsed = _with_json_members(feed).withColumns(
        {
            name: strict_cast(raw_value, CUSTOMERS.types[name])
            for name, raw_value in raw_values.items()
        }
    )
    rejection_reason = (
        when(json_fields.isNull(), "malformed")
        .when(col("customer_id").isNull(), "missing_key")
        .when(any_cast_failed(raw_values), "bad_value")
    )
    return parsed.withColumn("reason", rejection_reason).drop("members")


def _with_json_members(feed: DataFrame) -> DataFrame:
    """Add ``members``, a string map of top-level fields, or null unless the payload is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the payload is
    wrapped in an array, followed by a sentinel object containing the payload's hash. The sentinel is parsed
    as the second element only if the payload has no trailing content.
    """
    payload_hash = xxhash64("payload").cast("string")
    wrapped_json = concat(
        lit("["), "payload", lit(',{"seal":"'), payload_hash, lit('"}]')
    )
    parsed = feed.withColumn(
        "members",
        from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
    )
    is_single_object = try_element_at(get("members", 1), lit("seal")) == payload_hash
    return parsed.withColumn("members", when(is_single_object, get("members", 0)))
