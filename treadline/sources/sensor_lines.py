"""Parser for comma-separated sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from treadline.functions.parsing import any_cast_failed, strict_cast
from treadline.sources.schemas import TIRE_TELEMETRY


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` by position into the telemetry schema's columns and add a rejection ``reason``.

    The reason is ``malformed``, ``header``, ``missing_key`` or ``bad_value``, or null for a valid line.
    Quoting is not supported, whitespace is not trimmed, and empty fields become null.
    """
    fields = col("fields")
    raw_values = {
        name: nullif(get(fields, index), lit(""))
        for index, name in enumerate(TIRE_TELEMETRY.columns)
    }
    parsed = lines.withColumn("fields", split("line_text", ",")).withColumns(
        {
            name: strict_cast(raw_value, TIRE_TELEMETRY.types[name])
            for name, raw_value in raw_values.items()
        }
    )
    rejection_reason = (
        when(fields.isNull() | (size(fields) != len(raw_values)), "malformed")
        .when(col("telemetry_id") == "telemetry_id", "header")
        .when(col("telemetry_id").isNull(), "missing_key")
        .when(any_cast_failed(raw_values), "bad_value")
    )
    return parsed.withColumn("reason", rejection_reason).drop("fields")
