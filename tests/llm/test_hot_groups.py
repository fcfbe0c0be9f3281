"""Test skewed corpora where half the rows share a key: results are complete and the hot key spans multiple tasks."""

from __future__ import annotations

import pytest

from tests.llm.support import documents, prose
from tests.support import PLAIN_SHUFFLE_CONF, assert_same_rows, max_task_share, settings
from treadline.llm.exact_dedup import find_exact_copies
from treadline.llm.simhash import find_near_copies
from treadline.llm.url_filter import apply_url_rules, build_rule_table

ROWS = 1600
MAX_TASK_SHARE = 0.3


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with settings(spark, PLAIN_SHUFFLE_CONF):
        yield


def make_skewed_documents(spark, hot_text: str, make_text):
    """Create documents with ``hot_text`` for even IDs and ``make_text(doc_id)`` for odd IDs."""
    rows = [
        (doc_id, make_text(doc_id) if doc_id % 2 else hot_text)
        for doc_id in range(ROWS)
    ]
    return documents(spark, rows).repartition(16)


@pytest.mark.parametrize(
    ("find", "group"),
    [(find_exact_copies, "keep_id"), (find_near_copies, "component_id")],
)
def test_large_duplicate_group_does_not_skew_tasks(spark, find, group):
    result_df = find(
        make_skewed_documents(
            spark, prose(30, "common"), lambda doc_id: prose(30, doc_id)
        )
    )
    assert_same_rows(
        result_df.select("doc_id", group),
        [(doc_id, doc_id % 2 * doc_id) for doc_id in range(ROWS)],
    )
    assert max_task_share(result_df) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    ("url", "blocked"), [("http://hot.net/es/", ROWS // 2), ("http://hot.org/", 0)]
)
def test_hot_url_does_not_skew_tasks_with_or_without_matching_rule(spark, url, blocked):
    pages_df = make_skewed_documents(
        spark, url, lambda doc_id: f"http://site{doc_id}.net/"
    )
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, block=["hot.net/es/"]), "text"
    )
    assert (
        result_df.count() == ROWS
        and result_df.where("verdict = 'block'").count() == blocked
    )
    assert max_task_share(result_df) < MAX_TASK_SHARE
