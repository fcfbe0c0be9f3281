"""Register a warehouse in the catalog, with its tables in one database and the star schema views in another."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from treadline.plans.star import publish_views
from treadline.session import run_concurrently
from treadline.sources.schemas import CORE_TABLES, MONEY_TOTAL, TableSchema
from treadline.sources.tables import Warehouse
from treadline.sources.views import select_empty, sql_text

_WATCHED_VIEWS = ("fact_sales", "fact_telemetry")
_TABLES_WITH_LINE_TOTALS = ("sales_order_items", "fact_sales")


@dataclass(frozen=True)
class SharedCatalog:
    warehouse: Warehouse
    table_database: str
    view_database: str

    def declare(self) -> None:
        """Create or truncate the nine core tables and publish them with the views. Both reflect later writes."""
        spark = self.warehouse.spark

        def reset_table(schema: TableSchema) -> None:
            self.warehouse.table(schema).replace(spark.sql(select_empty(schema.types)))

        run_concurrently(spark, reset_table, CORE_TABLES.values())
        publish_views(
            self.warehouse, f"{self.view_database}.", f"{self.table_database}."
        )

    def seen_elsewhere(self, stage: str) -> DataFrame:
        """Snapshot ``rows`` and ``amount`` for the tables and two fact views, queried by name from a new session."""
        databases = dict.fromkeys(CORE_TABLES, self.table_database) | dict.fromkeys(
            _WATCHED_VIEWS, self.view_database
        )
        statement = " UNION ALL ".join(
            f"""SELECT {sql_text(stage)} AS stage, '{name}' AS object_name, count(*) AS rows,
                       CAST({'sum(line_total)' if name in _TABLES_WITH_LINE_TOTALS else 'NULL'} AS {MONEY_TOTAL}) AS amount
                FROM {database}.{name}"""
            for name, database in databases.items()
        )
        spark = self.warehouse.spark
        return spark.createDataFrame(spark.newSession().sql(statement).toArrow())
