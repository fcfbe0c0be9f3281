"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, then packing.

Cheap, coarse stages run first to reduce the input to the more expensive ones. Each stage's output is materialized
to shared storage, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from treadline.cli import main
from treadline.llm import stages
from treadline.llm.corpus import read_table
from treadline.sources.scratch import materialize, staged

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("exact_dedup", stages.deduplicate_exactly),
    ("simhash_near_dedup", stages.deduplicate_nearly),
    ("substring_dedup", stages.deduplicate_passages),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the retained documents as packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in filter_stages:
            # Delete a stage's staged input as soon as its output is written.
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    staged(stage(spark, docs, sf_dir), spark)
                )
        return materialize(packing_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main(commands=[run])
