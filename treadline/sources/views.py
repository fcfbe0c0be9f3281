"""SQL view helpers. Unqualified names create temporary views; database-qualified names persist in the catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from treadline.sources import files
from treadline.sources.schemas import TableSchema

# Per session, maps each tracked temporary view to the path of its stored table.
_TRACKED_VIEWS: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def get_database_name(view_name: str) -> str:
    """Return the database part of a view name or prefix, or an empty string if it is unqualified."""
    return view_name.rpartition(".")[0]


def ensure_view_database(spark: SparkSession, view_name: str) -> None:
    """Create the database of a qualified view name or prefix if it does not exist."""
    if get_database_name(view_name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {get_database_name(view_name)}")


def create_view(
    spark: SparkSession, view_name: str, query: str, comment: str = ""
) -> None:
    """Create or replace a view."""
    _TRACKED_VIEWS.get(spark, {}).pop(view_name, None)
    view_type = "VIEW" if get_database_name(view_name) else "TEMP VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {view_name} COMMENT {sql_text(comment)} AS {query}"
    )


def create_tracked_view(
    spark: SparkSession, view_name: str, folder: str, query: str
) -> None:
    """Create a view of the table in ``folder`` that :func:`refresh_tracked_views` keeps up to date.

    A persistent view is recorded by a marker file in that folder, so writers in other applications can find it too.
    """
    table_path = files.qualify_path(spark, folder)
    marker_path = files.join(folder, "_views", view_name)
    create_view(spark, view_name, query, table_path)
    if not get_database_name(view_name):
        _TRACKED_VIEWS.setdefault(spark, {})[view_name] = table_path
    elif not files.exists(spark, marker_path):
        files.write_bytes(spark, marker_path, b"")


def refresh_tracked_views(
    spark: SparkSession, folder: str, build_query: Callable[[], str]
) -> None:
    """Update the definitions of the views tracking the table in ``folder``, skipping any that have been replaced."""
    table_path = files.qualify_path(spark, folder)
    for view_name in files.list_names(spark, files.join(folder, "_views")):
        if (
            spark.catalog.tableExists(view_name)
            and spark.catalog.getTable(view_name).description == table_path
        ):
            spark.sql(f"ALTER VIEW {view_name} AS {build_query()}")
    for session, session_views in list(_TRACKED_VIEWS.items()):
        for view_name, tracked_path in list(session_views.items()):
            if (
                tracked_path == table_path
                and session.sparkContext is spark.sparkContext
            ):
                create_tracked_view(session, view_name, folder, build_query())


def select_from_files(
    spark: SparkSession, schema: TableSchema, path: str, folders: Sequence[str] = ()
) -> str:
    """Build SQL that selects the declared columns from the Parquet files at ``path``, or in ``folders`` under it.

    The files are listed again each time the query runs.
    """
    columns = ", ".join(
        f"CAST(`{column}` AS {dtype}) AS `{column}`"
        for column, dtype in schema.types.items()
    )
    base_path = files.qualify_path(spark, path)
    pattern = (
        files.join(base_path, f"{{{','.join(folders)}}}") if folders else base_path
    )
    options = f" WITH (basePath = {sql_text(base_path)})" if folders else ""
    return f"SELECT {columns} FROM parquet.`{pattern.replace('`', '``')}`{options}"


def select_empty(column_types: Mapping[str, str]) -> str:
    """Build SQL that returns an empty result with the given column names and types."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in column_types.items()
    )
    return f"SELECT {null_columns} WHERE false"


def select_string_literals(
    columns: Sequence[str], rows: Sequence[Sequence[str | None]]
) -> str:
    """Build SQL for a small inline table of string literals."""
    values = ", ".join(f"({', '.join(map(sql_text, row))})" for row in rows)
    return f"SELECT * FROM VALUES {values} AS listed({', '.join(columns)})"


def sql_text(text: str | None) -> str:
    return (
        "string(NULL)"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
