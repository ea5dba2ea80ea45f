"""Skew tests without broadcast: no task reads all copies of a row that is 1/3 of the corpus."""

import pytest

from tests.llm.corpus import prose, make_documents_from_rows
from tests.task_metrics import max_shuffle_records_per_task
from tripstrata.llm.packing import assign_chunks
from tripstrata.llm.quality_classifier import fit_quality_model, with_quality_score
from tripstrata.llm.quality_rules import drop_rule_breakers
from tripstrata.llm.sharding import with_shard
from tripstrata.llm.simhash import drop_near_duplicates
from tripstrata.sources.scratch import materialize

NUM_ROWS = 9000


@pytest.fixture(scope="module")
def corpus(spark):
    doc_ids = (i if i % 3 else 0 for i in range(NUM_ROWS))
    return materialize(
        make_documents_from_rows(
            spark, [(doc_id, prose(doc_id, 12), "aa") for doc_id in doc_ids]
        )
    )


def shards(docs):
    return with_shard(docs, 24)


def sequences(docs):
    return assign_chunks(
        docs.selectExpr("doc_id", "0 AS piece", "n_chars AS length"), 128
    )


def without_near_duplicates(docs):
    # Use max_distance=0 to avoid fingerprint replicas, which would outnumber the hot-key rows.
    return drop_near_duplicates(docs, max_distance=0)


def scored(docs):
    labels = docs.sparkSession.range(30).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality"
    )
    return with_quality_score(docs, fit_quality_model(docs, labels))


@pytest.mark.parametrize(
    "build", [shards, sequences, without_near_duplicates, drop_rule_breakers, scored]
)
def test_no_task_reads_all_hot_key_rows(spark, corpus, build):
    assert (
        0
        < max_shuffle_records_per_task(spark, lambda: build(corpus))
        < 0.75 * NUM_ROWS / 3
    )


def test_sampling_does_not_shuffle_all_labels_to_one_task(spark):
    docs = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")

    def fit_and_score():
        return with_quality_score(
            docs, fit_quality_model(docs, labels, max_examples=500)
        )

    assert max_shuffle_records_per_task(spark, fit_and_score) < NUM_ROWS / 4
