"""Profile a metric model's entries and validate its constraints against the current data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    when,
    zeroifnull,
)

from treadline.operators.keyed import union_all
from treadline.plans.metric_model import Constraint, ModelEntry, MetricModel
from treadline.plans.star import Star
from treadline.sources.scratch import materialize
from treadline.sources.views import select_string_literals


def profile_entries(model: MetricModel, star: Star) -> DataFrame:
    """Return each model entry with its ``value`` over all facts: a metric's result or a dimension's distinct count."""
    fact = model.fact
    metrics = list(model.fact.metrics)
    counts_df = _value_counts(star[fact.view], fact.dimensions)
    totals_df = model.query(star, metrics).select(
        *[col(name).cast("double") for name in metrics]
    )
    dfs = [
        _unpivot_values(totals_df, fact.view),
        _unpivot_values(
            counts_df.agg(*[count(name).alias(name) for name in fact.dimensions]),
            fact.view,
        ),
    ]
    # Count distinct attribute values in the referenced dimension rows to avoid joining to the fact table.
    for rel in model.relationships:
        referenced_df = star[rel.view].join(
            counts_df.select(col(rel.column).alias(rel.key)), rel.key, "left_semi"
        )
        distinct_counts = [
            count_distinct(name).alias(name)
            for name in dict.fromkeys([rel.key, *rel.dimensions])
        ]
        dfs.append(_unpivot_values(referenced_df.agg(*distinct_counts), rel.view))
    entries_df = counts_df.sparkSession.sql(
        select_string_literals(ModelEntry._fields, model.entries)
    ).drop("formula")
    df = entries_df.withColumn("plain", coalesce("alias_of", "name")).join(
        union_all(dfs), ["table_name", "plain"]
    )
    return df.select(*entries_df.columns, "value")


def check_constraints(model: MetricModel, star: Star) -> DataFrame:
    """Return each constraint with its table's total ``rows`` and the ``resolved_rows`` that match exactly one key."""
    foreign_keys_df = _value_counts(
        star[model.fact.view], tuple(rel.column for rel in model.relationships)
    )

    def count_keys(table: str, key: str) -> DataFrame:
        counts_df = star[table].groupBy(col(key).alias("value")).count()
        return counts_df.withColumn(
            "found", col("value").isNotNull() & (col("count") == 1)
        )

    def check_constraint(constraint: Constraint) -> DataFrame:
        if constraint.parent_table:
            parent_df = count_keys(
                constraint.parent_table, constraint.parent_column
            ).drop("count")
            child_df = foreign_keys_df.where(col("counted") == constraint.column_name)
            counts_df = child_df.withColumnRenamed(
                constraint.column_name, "value"
            ).join(parent_df, "value", "left")
        else:
            counts_df = count_keys(constraint.table_name, constraint.column_name)
        return counts_df.select(
            *[
                lit(value).cast("string").alias(name)
                for name, value in constraint._asdict().items()
            ],
            zeroifnull(F.sum("count")).alias("rows"),
            zeroifnull(F.sum(when(col("found"), col("count")))).alias("resolved_rows"),
        )

    return union_all(map(check_constraint, model.constraints))


def _value_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Compute the ``count`` per value of each column in one pass. ``counted`` names the column; the others are null."""
    grouping_col = coalesce(
        *[when(grouping(name) == 0, name) for name in columns]
    ).alias("counted")
    grouped = df.groupingSets([[name] for name in columns], *columns)
    return materialize(grouped.agg(grouping_col, count("*").alias("count")))


def _unpivot_values(summary_df: DataFrame, table: str) -> DataFrame:
    return summary_df.unpivot([], summary_df.columns, "plain", "value").withColumn(
        "table_name", lit(table)
    )
