"""Test language identification filters on held-out documents and against exact n-gram sets."""

import random
from zlib import crc32

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm.language_id import fit_language_filters, with_language
from tripstrata.llm.queries import language_predictions, read_table


def test_predicts_held_out_languages_on_sample_data(spark, sample_dir):
    true_langs = dict(
        rows(read_table(spark, sample_dir, "documents"), "doc_id", "lang")
    )
    predictions = rows(language_predictions(spark, sample_dir))
    assert sorted(row[0] for row in predictions) == sorted(true_langs)
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean(
            [
                true_langs[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_texts_and_ties(spark):
    train_rows = [
        (n, prose(n, lang=lang), lang)
        for n, lang in enumerate(["bb", "bb", "aa", "cc"])
    ]
    train_rows += [(None, None, "aa"), (9, prose(9), None), train_rows[0]]
    model = fit_language_filters(
        with_conflicting_columns(make_documents_from_rows(spark, train_rows))
    )
    mixed_lang_text = f"{prose(1, 2000)} {prose(2, 9000, 'cc').upper()}"
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, mixed_lang_text], lang="misleading")
    )
    predictions = [
        row[1:]
        for row in sorted(
            rows(with_language(docs, model), "doc_id", "lang_pred", "score")
        )
    ]
    assert [
        n for n, prediction in enumerate(predictions) if prediction == ("und", 0)
    ] == [0, 1, 2, 9]
    assert {lang for lang, _ in predictions} <= {"und", "aa", "bb", "cc"}
    assert [lang for lang, _ in predictions[-2:]] == ["aa", "cc"]


def test_single_pass_and_multi_pass_predictions_match(spark):
    multilingual_rows = [
        (
            n,
            prose(n).translate(
                {code: code + 256 * (n % 11 + 80) for code in range(97, 123)}
            ),
            f"l{n % 11}",
        )
        for n in range(44)
    ]
    duplicate_lang_rows = [
        (n, text, "twin") for n, text, lang in multilingual_rows[:33] if lang == "l0"
    ]
    model = fit_language_filters(
        make_documents_from_rows(spark, multilingual_rows[:33] + duplicate_lang_rows)
    )
    held_out = make_documents_from_rows(spark, multilingual_rows[33:])
    single_pass, multi_pass = (
        sorted(
            rows(
                with_language(held_out, model, langs_per_pass),
                "lang",
                "lang_pred",
                "score",
            )
        )
        for langs_per_pass in (256, 5)
    )
    assert single_pass == multi_pass and all(
        lang == lang_pred for lang, lang_pred, _ in single_pass
    )


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(0)
    alphabet = [chr(code) for code in range(0x4E00, 0x5E00)]
    train_text, unseen_text = (
        "".join(rng.choices(alphabet, k=size)) for size in (400_000, 30_000)
    )
    model = fit_language_filters(
        make_documents(spark, [train_text]), sizes=[3], min_share=0
    )
    scored_df = with_language(
        make_documents(spark, [unseen_text, unseen_text + train_text[:10_000]]), model
    )
    assert [
        row[1] for row in sorted(rows(scored_df, "doc_id", "score"))
    ] == pytest.approx([0, 0.25], abs=0.015)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_filters(make_documents(spark, []))
    assert rows(
        with_language(make_documents(spark, ["a"]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert with_language(make_documents(spark, []), model).isEmpty()
