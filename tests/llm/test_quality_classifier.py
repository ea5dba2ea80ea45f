"""Test the factorisation machine against its definition, and the classifier on held-out labels."""

import math
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from tests.comparison import collect_column, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm.factorisation import Features, TrainingConfig, predict_probabilities
from tripstrata.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from tripstrata.llm.queries import quality_scores, read_table
from tripstrata.session import create_local_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_sum_of_squares_form_matches_pairwise_interactions():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.4, (5, 30))
    indices = rng.permutation(30)[:12]
    values = rng.normal(size=12)
    log_odds = parameters[0, indices] @ values + sum(
        parameters[1:, indices[i]] @ parameters[1:, indices[j]] * values[i] * values[j]
        for i, j in combinations(range(12), 2)
    )
    actual = predict_probabilities(
        parameters, Features(indices, values, np.array([0, 0, 12]))
    )
    assert actual == pytest.approx([0.5, 1 / (1 + math.exp(-log_odds))])


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    labels = dict(rows(read_table(spark, sample_dir, "labels"), "doc_id", "quality"))
    predictions = rows(quality_scores(spark, sample_dir))
    assert len(predictions) == read_table(spark, sample_dir, "documents").count()
    for doc_id, held_out, score, pred in predictions:
        assert held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and pred == (score >= 0.5)
    for label in (0, 1):
        correct = [
            pred == label
            for doc_id, held_out, _, pred in predictions
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(correct) >= 0.95


def test_learns_text_metadata_interaction_regardless_of_partitioning(spark):
    # The label is 1 when the text matches its declared language, which is not linearly separable.
    doc_rows = [
        (n, ("ka lo mi", "ei gk wz")[n % 2], ("aa", "bb")[n // 2 % 2])
        for n in range(200)
    ]
    label_rows = [(n, int(n % 2 == n // 2 % 2)) for n in range(200)]
    docs = make_documents_from_rows(spark, doc_rows)
    labels = create_local_df(spark, label_rows, LABEL_SCHEMA)
    fit_kwargs = dict(
        metadata=["lang"], max_examples=150, training=TrainingConfig(shard_rows=50)
    )
    model = fit_quality_model(docs, labels, **fit_kwargs)
    assert sorted(collect_column(drop_low_quality(docs, model), "doc_id")) == [
        n for n, label in label_rows if label
    ]
    repartitioned_model = fit_quality_model(
        docs.repartition(3), labels.repartition(2), **fit_kwargs
    )
    assert (repartitioned_model.parameters == model.parameters).all()


def test_scores_all_rows_with_edge_case_texts_and_labels(spark):
    edge_case_df = make_documents(spark, EDGE_CASE_TEXTS, lang=None)
    docs = with_conflicting_columns(
        edge_case_df.union(edge_case_df).union(
            make_documents_from_rows(spark, [(None, prose(1), "aa")])
        )
    )
    labels = [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (11, 1), (None, 1), (999, 1)]
    model = fit_quality_model(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), ["lang"]
    )
    scores = rows(with_quality_score(docs, model), "doc_id", "score")
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS) + 1
        and len(set(scores)) == len(EDGE_CASE_TEXTS) + 1
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] < 0.5 < dict(scores)[11]
    assert drop_low_quality(docs, model).dtypes == docs.dtypes


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(
        make_documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_column(
        with_quality_score(make_documents(spark, ["a", None]), model), "score"
    ) == [0.5, 0.5]
    assert with_quality_score(make_documents(spark, []), model).isEmpty()
