"""Customer identity resolution: group accounts linked transitively by shared emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from treadline.functions.text import extract_digits, normalize_text
from treadline.operators.components import connected_components
from treadline.sources.scratch import materialize


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each account's ``group_id`` (the smallest account id in its group) and ``group_size``.

    Contact details shared by several accounts are the graph's nodes, and an account that uses two of them is
    an edge. This avoids generating account pairs: an email shared by millions is still a single node.
    """
    accounts = materialize(_normalize_contact_details(customers))
    contacts = accounts.select(explode(array("email", "phone")).alias("node")).where(
        "node IS NOT NULL"
    )
    shared_contacts = materialize(
        contacts.groupBy("node").count().where("count > 1").select("node")
    )
    linked_accounts = materialize(
        accounts.join(shared_contacts.toDF("a"), col("email") == col("a"), "left")
        .join(shared_contacts.toDF("b"), col("phone") == col("b"), "left")
        .where("a IS NOT NULL OR b IS NOT NULL")
        .select("customer_id", "a", "b")
    )
    members = (
        linked_accounts.select("customer_id", coalesce("a", "b").alias("node"))
        .join(connected_components(linked_accounts.select("a", "b")), "node", "left")
        .select("customer_id", coalesce("component", "node").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return accounts.join(
        members.join(materialize(groups), "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _normalize_contact_details(customers: DataFrame) -> DataFrame:
    """Normalize emails and phones, prefixing them so they cannot collide. Unusable values become null."""
    email = normalize_text("email")
    phone = extract_digits("phone")
    return customers.select(
        "customer_id",
        when(email != "", concat(lit("@"), email)).alias("email"),
        when(phone.rlike("[1-9]"), concat(lit("#"), phone)).alias("phone"),
    )
