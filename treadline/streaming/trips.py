"""Incremental sessionization of each tire set's readings into trips, split by an inactivity gap.

Spark's session windows need a watermark to update a table, which would drop late readings, and they sort all
readings for a key in one task. Instead, each micro-batch is aggregated into time segments and merged with adjacent
or overlapping stored trips, so a late reading can extend a trip or merge two.

Trips are partitioned by start date, so a batch only reads the partitions near its own dates. The rare trips that
last longer than a day go to the null partition, which every batch reads.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    call_function,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from treadline.functions.dates import to_date
from treadline.operators.keyed import filter_not_null, union_all
from treadline.sources.schemas import SENSOR_VALUE, TIRE_SET_KEY, TableSchema
from treadline.sources.scratch import staged
from treadline.sources.stored import DELETED, ProgressMarker
from treadline.sources.tables import Warehouse
from treadline.streaming.batches import start_stream
from treadline.streaming.readings import (
    deduplicate_readings,
    build_seen_readings_schema,
)

TRIP_READINGS = build_seen_readings_schema("trip_readings")
TRIPS = TableSchema(
    "trips",
    {
        **dict.fromkeys(TIRE_SET_KEY, "string"),
        "filed_on": "date",
        "started_ts": "timestamp_ntz",
        "ended_ts": "timestamp_ntz",
        "readings": "bigint",
        "max_speed_mph": SENSOR_VALUE,
        "min_pressure_psi": SENSOR_VALUE,
    },
    key_width=4,
    day="filed_on",
    partitioned_by="filed_on",
)

_MAX_FILED_TRIP_DURATION = timedelta(days=1)


def track_trips(
    readings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    pause: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Start a stream that upserts trips. A gap longer than ``pause`` between two readings starts a new trip."""
    seen_table = warehouse.table(TRIP_READINGS)
    trips_table = warehouse.table(TRIPS)

    def upsert_batch(batch: DataFrame, marker: ProgressMarker) -> None:
        with staged(
            _aggregate_trip_segments(
                deduplicate_readings(seen_table, batch, marker), pause
            ),
            warehouse.spark,
        ) as segments:
            candidate_trips = trips_table.lookup(
                _get_candidate_trip_days(segments, pause), [*TIRE_SET_KEY, "filed_on"]
            )
            trips_table.upsert(
                _compute_trip_changes(segments, candidate_trips, pause), marker
            )

    valid_readings = filter_not_null(readings, *TIRE_SET_KEY, "reading_ts")
    required_columns = [
        *TRIP_READINGS.columns,
        *TIRE_SET_KEY,
        "avg_speed_mph",
        "tire_pressure_psi",
    ]
    return start_stream(
        valid_readings.select(required_columns), warehouse, "trips", upsert_batch, every
    )


def _aggregate_trip_segments(readings: DataFrame, pause: timedelta) -> DataFrame:
    """Aggregate readings into tumbling windows of length ``pause``; a window cannot contain a gap between trips."""
    time_bucket = call_function(
        "div", expr("reading_ts - TIMESTAMP_NTZ '0001-01-01 00:00:00'"), lit(pause)
    )
    return readings.groupBy(*TIRE_SET_KEY, time_bucket.alias("slot")).agg(
        F.min("reading_ts").alias("started_ts"),
        F.max("reading_ts").alias("ended_ts"),
        count("*").alias("readings"),
        F.max("avg_speed_mph").alias("max_speed_mph"),
        F.min("tire_pressure_psi").alias("min_pressure_psi"),
    )


def _get_candidate_trip_days(segments: DataFrame, pause: timedelta) -> DataFrame:
    """Return, per tire set, the partition dates that may hold a trip to merge with one of its segments."""
    earliest = col("started_ts") - lit(pause + _MAX_FILED_TRIP_DURATION)
    latest = col("ended_ts") + lit(pause)
    partition_dates = array_append(
        sequence(earliest.cast("date"), latest.cast("date")), lit(None).cast("date")
    )
    return segments.select(*TIRE_SET_KEY, explode(partition_dates).alias("filed_on"))


def _compute_trip_changes(
    segments: DataFrame, stored_trips: DataFrame, pause: timedelta
) -> DataFrame:
    """Return upserts for trips with a new segment, and deletes for stored trips superseded under a different key."""
    trip_key = struct("filed_on", "started_ts")
    intervals = union_all([segments, stored_trips.withColumn("stored_key", trip_key)])
    # A tire set has at most two intervals per time bucket, so the window size depends on time span, not reading count.
    tire_set_window = Window.partitionBy(*TIRE_SET_KEY).orderBy("started_ts", "slot")
    previous_max_end = F.max("ended_ts").over(
        tire_set_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_trip_start = previous_max_end.isNull() | (
        col("started_ts") > previous_max_end + lit(pause)
    )
    sessionized = intervals.withColumn(
        "opening", when(is_trip_start, col("started_ts"))
    ).withColumn(
        "trip",
        F.max("opening").over(
            tire_set_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    is_short_trip = col("ended_ts") <= col("started_ts") + lit(_MAX_FILED_TRIP_DURATION)
    trips = (
        sessionized.groupBy(*TIRE_SET_KEY, col("trip").alias("started_ts"))
        .agg(
            F.max("ended_ts").alias("ended_ts"),
            F.sum("readings").alias("readings"),
            F.max("max_speed_mph").alias("max_speed_mph"),
            F.min("min_pressure_psi").alias("min_pressure_psi"),
            count("slot").alias("new_stretches"),
            collect_list("stored_key").alias("stored_keys"),
        )
        .where("new_stretches > 0")
        .withColumn("filed_on", when(is_short_trip, to_date("started_ts")))
    )
    changes = trips.withColumn(
        "written", explode(array_union(array(trip_key), "stored_keys"))
    )
    return changes.select(
        *TIRE_SET_KEY,
        "written.*",
        *TRIPS.values,
        (col("written") != trip_key).alias(DELETED),
    )
