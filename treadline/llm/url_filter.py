"""URL allowlist and blocklist filtering by host and path, using only DataFrame operations.

To avoid pairwise comparison with the rules, each URL is expanded into the few ``host suffix + path prefix``
expressions that a matching rule could equal. These are semi-joined to the rules on a four-byte hash prefix, which
is cheap for rule lists of any size. Only the resulting candidates are verified against the full SHA-256 digest.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from treadline.llm.documents import wrap_rows, unwrap_rows
from treadline.operators.skew import hot_key_threshold, salted_join
from treadline.sources.scratch import materialize, staged

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A few rules written as ``example.com/en/``, as the table that :func:`judge_urls` takes."""
    rule_literals = [
        lit([rule, verdict])
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for rule in rules
    ]
    rules_df = spark.range(1, numPartitions=1).select(
        explode(array(*rule_literals).cast("array<array<string>>"))
    )
    return rules_df.select(col("col")[0].alias("rule"), col("col")[1].alias("verdict"))


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the best matching rule) and ``verdict``.

    ``rules_df`` has the columns ``rule`` (a host with an optional path) and ``verdict``. A rule matches URLs on its
    host or any subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties broken
    by the longer host. A rule listed with both verdicts blocks. Null rules are ignored.

    The host is the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``. The path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule``
    is null and the verdict is ``default``. Duplicate rows are preserved, and empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        coalesce(regexp_extract(url_column, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    hashed_rules_df = _hash_rules(rules_df, prefix_bytes)
    bounds = _collect_rule_bounds(hashed_rules_df)
    # A scope is a URL truncated to the rule bounds. URLs in a scope share a verdict, so expand each scope only once.
    scope = struct(
        substring_index("host", ".", -bounds.labels).alias("host"),
        left("path", lit(bounds.length)).alias("path"),
    )
    urls_df = wrap_rows(pages_df, host=_ascii_lower(host), path=path).withColumn(
        "scope", scope
    )
    with staged(
        urls_df.groupBy("scope").agg(count("*").alias("pages")), pages_df.sparkSession
    ) as scopes_df:
        joined_df = scopes_df.join(
            _find_best_matching_rules(scopes_df, hashed_rules_df, bounds, prefix_bytes),
            "scope",
            "left",
        )
        # Keep unmatched scopes only if they are hot keys, so that their rows are salted too.
        is_hot = col("pages") > hot_key_threshold(scopes_df, "pages")
        verdicts_df = materialize(joined_df.where(col("winner").isNotNull() | is_hot))
    return unwrap_rows(
        salted_join(urls_df, verdicts_df, ["scope"], "pages", "left"),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _hash_rules(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    host, path = (regexp_extract("rule", r"(?s)([^/]*)(.*)", group) for group in (1, 2))
    parsed_df = rules_df.where(col("rule").isNotNull()).select(
        _ascii_lower(host).alias("host"), path.alias("path"), "verdict"
    )
    return parsed_df.withColumn("rule", concat("host", "path")).withColumns(
        _hash_columns("rule", prefix_bytes)
    )


def _collect_rule_bounds(rules_df: DataFrame) -> Row:
    """Collect the maximum host label count, path length and path depth, and the lengths of non-directory paths."""
    path = col("path")
    bounds = rules_df.agg(
        coalesce(F.max(regexp_count("host", lit(r"\."))) + 1, lit(1)).alias("labels"),
        coalesce(F.max(F.length(path)), lit(0)).alias("length"),
        coalesce(F.max(regexp_count(path, lit("/"))), lit(0)).alias("folders"),
        collect_set(when(~path.endswith("/"), F.length(path))).alias("other_ends"),
        count_if(~coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))).alias(
            "invalid"
        ),
    ).first()
    if bounds.invalid:
        raise ValueError(
            f"{bounds.invalid} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    return bounds


def _find_best_matching_rules(
    scopes_df: DataFrame, rules_df: DataFrame, bounds: Row, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule as ``winner`` for each ``scope`` with at least one match."""
    expressions_df = _expand_url_expressions(scopes_df, bounds).withColumns(
        _hash_columns("expression", prefix_bytes)
    )
    matches_df = expressions_df.join(
        rules_df.select("prefix"), "prefix", "left_semi"
    ).join(rules_df, "digest")
    precedence = struct(
        F.length("rule"), F.length("host"), col("verdict") == BLOCK, "rule", "verdict"
    )
    return matches_df.groupBy("scope").agg(F.max(precedence).alias("winner"))


def _expand_url_expressions(scopes_df: DataFrame, bounds: Row) -> DataFrame:
    """Explode each scope into one row per combination of host suffix and path prefix that a rule could match."""
    host = col("scope.host")
    path = col("scope.path")
    suffixes = [
        substring_index(host, ".", -num_labels)
        for num_labels in range(1, bounds.labels + 1)
    ]
    dir_prefixes = [
        concat(substring_index(path, "/", depth), lit("/"))
        for depth in range(1, bounds.folders + 1)
    ]
    other_prefixes = [left(path, lit(length)) for length in bounds.other_ends]
    prefixes = F.filter(
        array(*dir_prefixes, *other_prefixes).cast("array<string>"),
        lambda prefix: path.startswith(prefix),
    )
    return (
        scopes_df.withColumn("suffix", explode(array_distinct(array(*suffixes))))
        .withColumn("start", explode(array_distinct(prefixes)))
        .select("scope", concat("suffix", "start").alias("expression"))
    )


def _hash_columns(column: str, prefix_bytes: int) -> dict[str, Column]:
    digest = unhex(sha2(column, 256))
    return {"digest": digest, "prefix": substring(digest, 1, prefix_bytes)}


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
