"""Resampling of irregular readings to each wheel's tread depth at the start of every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lag,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from treadline.functions.dates import to_date, midnight
from treadline.functions.stats import safe_divide
from treadline.operators.keyed import filter_not_null
from treadline.sources.schemas import WHEEL_KEY, TableSchema
from treadline.telemetry.sensors import DEPTH, is_plausible_depth
from treadline.telemetry.wear import MAX_DEPTH_STEP_32NDS

MONTHLY_DEPTHS = TableSchema(
    "wheel_monthly_depths",
    {
        **dict.fromkeys(WHEEL_KEY, "string"),
        **dict.fromkeys(["month", "before_ts", "after_ts"], "timestamp_ntz"),
        DEPTH: "double",
    },
    key_width=4,
)


def interpolate_monthly_depths(telemetry: DataFrame, calendar: DataFrame) -> DataFrame:
    """Interpolate each wheel's depth at every month start between its first and last reading.

    Rows include the timestamps of the two surrounding readings. Interpolation is linear in time, but the earlier
    depth is forward-filled when an increase indicates a tire replacement. Only a month's first and last readings
    can be adjacent to a month boundary, so the others are dropped on the map side.
    """
    readings = (
        filter_not_null(telemetry, *WHEEL_KEY)
        .where(is_plausible_depth())
        .withColumn("date_key", to_date("reading_ts"))
    )
    month = trunc("date_key", "month")
    elapsed = col("reading_ts") - midnight(month)

    def max_reading_by(sort_key: Column) -> Column:
        return F.max(
            struct(
                sort_key.alias("time"),
                "telemetry_id",
                "reading_ts",
                col(DEPTH).alias("depth"),
            )
        )

    boundary_readings = (
        readings.join(calendar, "date_key", "left_semi")
        .groupBy(*WHEEL_KEY, month.alias("first_day"))
        .agg(
            max_reading_by(-elapsed).alias("after"),
            max_reading_by(elapsed).alias("last"),
        )
    )
    # Fill gaps: each month with readings emits a row for itself and for any empty months directly before it.
    wheel_window = Window.partitionBy(*WHEEL_KEY).orderBy("first_day")
    after = col("after")
    fill_start = coalesce(
        add_months(lag("first_day").over(wheel_window), 1), "first_day"
    )
    month_starts = (
        boundary_readings.withColumns(
            {"since": fill_start, "before": lag("last").over(wheel_window)}
        )
        .withColumn(
            "month", explode(sequence("since", "first_day", expr("INTERVAL 1 MONTH")))
        )
        .withColumn("month", midnight(col("month")))
        .withColumn(
            "before",
            when(after.reading_ts == col("month"), after).otherwise(col("before")),
        )
    )
    before = col("before")
    depth_change = after.depth - before.depth
    elapsed_fraction = safe_divide(
        *[
            (end - before.reading_ts).cast("decimal(18,6)")
            for end in (col("month"), after.reading_ts)
        ]
    )
    depth = before.depth + zeroifnull(
        when(depth_change <= MAX_DEPTH_STEP_32NDS, depth_change * elapsed_fraction)
    )
    return filter_not_null(month_starts, "before").select(
        *WHEEL_KEY,
        "month",
        before.reading_ts.alias("before_ts"),
        after.reading_ts.alias("after_ts"),
        depth.alias(DEPTH),
    )
