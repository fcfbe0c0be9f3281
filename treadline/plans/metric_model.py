"""Semantic layer that translates requests for named metrics and dimensions into star schema joins and aggregations."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, to_json

from treadline.operators.keyed import union_all
from treadline.plans.star import Star
from treadline.sources.views import (
    ensure_view_database,
    create_view,
    select_string_literals,
)


@dataclass(frozen=True)
class Fact:
    """A fact table with its primary ``key``, its own dimensions, and metrics defined as SQL over ``measures``.

    Metrics must ignore rows whose measures are all null.
    """

    view: str
    key: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    metrics: Mapping[str, str]


@dataclass(frozen=True)
class Relationship:
    """A named many-to-one relationship from a fact's foreign key ``column`` to a dimension view's primary ``key``."""

    name: str
    column: str
    view: str
    key: str
    dimensions: tuple[str, ...]


@dataclass(frozen=True)
class MetricRequest:
    """A request for metrics, grouped ``by`` dimensions and filtered by all conditions in ``where``.

    ``where`` maps a dimension to a value, a list of values, or a function that builds a predicate from its column.
    A key can also be a tuple of dimensions, mapped to a function that takes one column per dimension.
    """

    metrics: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str | tuple[str, ...], object] = field(default_factory=dict)

    @property
    def conditions(self) -> list[tuple[tuple[str, ...], Callable[..., Column]]]:
        return [
            ((names,) if isinstance(names, str) else names, _as_condition(filter_spec))
            for names, filter_spec in self.where.items()
        ]

    @property
    def dimensions(self) -> list[str]:
        return [*self.by, *(name for names, _ in self.conditions for name in names)]


class ModelEntry(NamedTuple):
    """A catalog entry for a metric, a dimension, or an alias of either. Only metrics have a ``formula``."""

    kind: str
    table_name: str
    name: str
    alias_of: str | None
    description: str
    formula: str | None


class Constraint(NamedTuple):
    """A primary key, or a foreign key referencing a parent table."""

    name: str
    kind: str
    table_name: str
    column_name: str
    parent_table: str | None = None
    parent_column: str | None = None


@dataclass(frozen=True)
class MetricModel:
    """A fact table, its relationships, and the ``descriptions`` and ``aliases`` of its metrics and dimensions.

    ``rollups`` hold the same facts at a coarser grain. A query reads a rollup instead of the fact table whenever
    the rollup covers all requested metrics and dimensions.
    """

    fact: Fact
    relationships: tuple[Relationship, ...]
    descriptions: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    rollups: tuple[Fact, ...] = ()

    @property
    def metrics(self) -> list[str]:
        return list(ChainMap(*[fact.metrics for fact in (*self.rollups, self.fact)]))

    @property
    def dimensions(self) -> list[str]:
        return [
            *self.fact.dimensions,
            *(name for rel in self.relationships for name in rel.dimensions),
        ]

    @property
    def entries(self) -> list[ModelEntry]:
        """Catalog entries for the fact's metrics, each table's dimensions (including its key), and all aliases."""
        fact, descriptions = self.fact, self.descriptions
        table_dims = {fact.view: fact.dimensions} | {
            rel.view: (rel.key, *rel.dimensions) for rel in self.relationships
        }
        entries = [
            ModelEntry("metric", fact.view, name, None, descriptions[name], expr)
            for name, expr in fact.metrics.items()
        ]
        for table, names in table_dims.items():
            entries += [
                ModelEntry("dimension", table, name, None, descriptions[name], None)
                for name in dict.fromkeys(names)
            ]
        by_name = {entry.name: entry for entry in entries}
        return entries + [
            by_name[name]._replace(name=alias, alias_of=name)
            for alias, name in self.aliases.items()
        ]

    @property
    def constraints(self) -> list[Constraint]:
        """The primary key of each table, and the fact table's foreign keys."""
        fact, rels = self.fact, self.relationships
        keys = [
            Constraint(f"{table.view}_key", "primary_key", table.view, table.key)
            for table in (fact, *rels)
        ]
        return keys + [
            Constraint(
                rel.name, "many_to_one", fact.view, rel.column, rel.view, rel.key
            )
            for rel in rels
        ]

    def star_join(
        self, star: Star, dimensions: Iterable[str], fact_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``dimensions`` to the fact rows, joining only the dimension views that provide them.

        Uses left joins so that adding a dimension never changes a total: unmatched keys produce nulls.
        """
        requested_dims = {self._dimension(name) for name in dimensions}
        df = star[self.fact.view] if fact_df is None else fact_df
        for rel in self.relationships:
            attributes = [name for name in rel.dimensions if name in requested_dims]
            if attributes:
                dim_df = star[rel.view].select(
                    col(rel.key).alias(rel.column), *attributes
                )
                df = df.join(dim_df, rel.column, "left")
        return df

    def query(
        self,
        star: Star,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str | tuple[str, ...], object] | None = None,
    ) -> DataFrame:
        """Evaluate one :class:`MetricRequest`. Columns are named as requested; unknown names raise ``ValueError``."""
        request = MetricRequest(metrics, by, where or {})
        fact = self._fact_for(request)
        df = self.star_join(star, request.dimensions, star[fact.view]).where(
            self._filter(request)
        )
        grouped = df.groupBy(*[col(self._dimension(name)).alias(name) for name in by])
        return grouped.agg(
            *[F.expr(fact.metrics[self._metric(name)]).alias(name) for name in metrics]
        )

    def query_batch(self, star: Star, requests: Sequence[MetricRequest]) -> DataFrame:
        """Evaluate a batch of requests, returning ``request_no``, ``dimension_value``, ``metric`` and ``value``.

        Requests against the same fact table share a single scan. When grouping by multiple dimensions,
        ``dimension_value`` is a JSON object.
        """
        by_view: dict[str, dict[int, MetricRequest]] = {}
        for request_no, request in enumerate(requests, start=1):
            by_view.setdefault(self._fact_for(request).view, {})[request_no] = request
        facts = {fact.view: fact for fact in (self.fact, *self.rollups)}
        return union_all(
            self._answer_together(star, facts[view], batch)
            for view, batch in by_view.items()
        )

    def publish(self, spark: SparkSession, name: str, prefix: str = "") -> None:
        """Publish the model as SQL views, on top of the views already published with ``prefix``.

        The view ``name`` exposes the fact's measures with every dimension and dimension alias. Also creates the
        metadata views described in :meth:`publish_lists`.
        """
        columns = [
            f"fact.{column}" for column in (*self.fact.measures, *self.fact.dimensions)
        ]
        from_clause = f"{prefix}{self.fact.view} AS fact"
        for rel in self.relationships:
            columns += [f"{rel.view}.{column}" for column in rel.dimensions]
            from_clause += f" LEFT JOIN {prefix}{rel.view} AS {rel.view} ON {rel.view}.{rel.key} = fact.{rel.column}"
        columns += [
            f"{column} AS {alias}"
            for alias, column in self.aliases.items()
            if column in self.dimensions
        ]
        create_view(
            spark, prefix + name, f"SELECT {', '.join(columns)} FROM {from_clause}"
        )
        self.publish_lists(spark, prefix + name)

    def publish_lists(self, spark: SparkSession, name: str) -> None:
        """Create or replace the model's metadata views.

        ``<name>_catalog`` lists its :attr:`entries` and ``<name>_relationships`` lists its :attr:`constraints`.
        ``<name>_metrics`` lists only the aggregate ``expression`` for each metric and metric alias.
        """
        ensure_view_database(spark, name)
        formulas = [
            (entry.name, entry.formula) for entry in self.entries if entry.formula
        ]
        create_view(
            spark,
            f"{name}_catalog",
            select_string_literals(ModelEntry._fields, self.entries),
        )
        create_view(
            spark,
            f"{name}_relationships",
            select_string_literals(Constraint._fields, self.constraints),
        )
        create_view(
            spark,
            f"{name}_metrics",
            select_string_literals(["metric", "expression"], formulas),
        )

    def _answer_together(
        self, star: Star, fact: Fact, requests: Mapping[int, MetricRequest]
    ) -> DataFrame:
        """Evaluate requests in one fact table scan, aggregating each row into every request whose filter it matches."""
        request_col = "request_no"
        label_col = "dimension_value"
        dimensions = [
            name for request in requests.values() for name in request.dimensions
        ]
        df = self.star_join(star, dimensions, star[fact.view])
        group_structs = [
            struct(
                lit(n).alias(request_col),
                self._label(request).alias(label_col),
                self._filter(request).alias("met"),
            )
            for n, request in requests.items()
        ]
        matched_df = df.select(*fact.measures, inline(array(*group_structs))).where(
            "met"
        )
        # An ungrouped request must return a result even if no rows match its filter.
        ungrouped_ids = lit(
            [n for n, request in requests.items() if not request.by]
        ).cast("array<int>")
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            explode(ungrouped_ids).alias(request_col)
        )

        metric_names = dict.fromkeys(
            self._metric(name)
            for request in requests.values()
            for name in request.metrics
        )
        totals = union_all([matched_df, placeholder_df]).groupBy(request_col, label_col)
        totals = totals.agg(
            *[
                F.expr(fact.metrics[name]).cast("double").alias(name)
                for name in metric_names
            ]
        )
        metric_structs = [
            struct(
                lit(n).alias("asked_by"),
                lit(name).alias("metric"),
                col(self._metric(name)).alias("value"),
            )
            for n, request in requests.items()
            for name in request.metrics
        ]
        results_df = totals.select(
            request_col, label_col, inline(array(*metric_structs))
        )
        return results_df.where(col(request_col) == col("asked_by")).drop("asked_by")

    def _filter(self, request: MetricRequest) -> Column:
        predicates = [
            func(*[col(self._dimension(name)) for name in names])
            for names, func in request.conditions
        ]
        return reduce(and_, predicates, lit(True))

    def _label(self, request: MetricRequest) -> Column:
        values = [col(self._dimension(name)).alias(name) for name in request.by]
        if len(values) > 1:
            return to_json(struct(*values), {"ignoreNullFields": "false"})
        return (values[0] if values else lit(None)).cast("string")

    def _fact_for(self, request: MetricRequest) -> Fact:
        if not request.metrics:
            raise ValueError("a request needs at least one metric")
        metrics = {self._metric(name) for name in request.metrics}
        columns = self._fact_columns(request)
        for fact in (*self.rollups, self.fact):
            if metrics <= set(fact.metrics) and columns <= set(fact.dimensions):
                return fact
        raise ValueError(
            f"{list(request.metrics)} cannot be sliced by {request.dimensions}"
        )

    def _fact_columns(self, request: MetricRequest) -> set[str]:
        """Return the fact columns needed for the request's dimensions, either directly or as foreign keys."""
        foreign_keys = {
            name: rel.column for rel in self.relationships for name in rel.dimensions
        }
        return {
            foreign_keys.get(name, name)
            for name in map(self._dimension, request.dimensions)
        }

    def _metric(self, name: str) -> str:
        return self._resolve(name, self.metrics, "metric")

    def _dimension(self, name: str) -> str:
        return self._resolve(name, self.dimensions, "dimension")

    def _resolve(self, name: str, valid_names: list[str], kind: str) -> str:
        resolved = self.aliases.get(name.lower(), name.lower())
        if resolved not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; the model has {', '.join(valid_names)}"
            )
        return resolved


def _as_condition(filter_spec: object) -> Callable[..., Column]:
    if callable(filter_spec):
        return filter_spec
    values = (
        list(filter_spec)
        if isinstance(filter_spec, (list, tuple, set, frozenset))
        else [filter_spec]
    )
    non_null_values = [value for value in values if value is not None]
    if len(non_null_values) < len(values):
        return lambda column: column.isin(non_null_values) | column.isNull()
    return lambda column: column.isin(non_null_values)
