"""Shared operator helpers for keying documents and passing input columns through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import StructType

from treadline.sources.scratch import materialize


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a sortable key that identifies a document even when ids are duplicated or null.

    Keys sort by ascending id, nulls last. Rows with the same id and text are treated as one document.
    """
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def join_to_texts(
    texts: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the narrow ``annotations_df`` to wide text rows on :func:`document_key` without sorting the wide side.

    Annotations grow with the corpus, so they are never broadcast, and the plan is the same at any scale.
    """
    return texts.join(annotations_df.hint("shuffle_hash"), "key", how)


def keep_first_per_group(
    docs: DataFrame, assignments: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Deduplicate ``docs`` to one row for the first document of each group, preserving all columns.

    For every row of ``docs``, ``assignments`` has its :func:`document_key` as ``key`` and its group's as ``first``.
    Dropping duplicate rows requires a sort, so it is only applied to documents that have duplicates.
    """
    first_key_counts = materialize(
        assignments.where(col("key") == col("first")).groupBy("key").count()
    )
    rows = wrap_rows(docs, key=document_key(col(id_column), col(text_column)))
    unique_rows = join_to_texts(
        rows, first_key_counts.where(col("count") == 1), "left_semi"
    )
    duplicate_rows = join_to_texts(
        rows, first_key_counts.where(col("count") > 1), "left_semi"
    )
    return unwrap_rows(unique_rows.unionByName(duplicate_rows.dropDuplicates(["key"])))


def wrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_columns.items()],
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and append ``results``, replacing any of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in names],
        *[value.alias(name) for name, value in results.items()],
    )


def build_keyed_schema(
    rows: DataFrame, columns_ddl: str, *extra_keys: str
) -> StructType:
    """Build a schema of key fields typed like the document key of ``rows``, followed by ``columns_ddl``."""
    key_schema = rows.select(
        *[col("key").alias(name) for name in ("key", *extra_keys)]
    ).schema.toNullable()
    return StructType([*key_schema, *StructType.fromDDL(columns_ddl)])
