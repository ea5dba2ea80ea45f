"""Test structure counts, the language model and perplexity thresholds using references and synthetic text."""

import math
import random
import string
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_column, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm import ngrams
from tripstrata.llm.arrays import offsets_to_row_indices
from tripstrata.llm.kneser_ney import fit_language_model, compute_log_probabilities
from tripstrata.llm.quality_rules import drop_rule_breakers, evaluate_document_quality
from tripstrata.llm.queries import quality_verdicts, read_table
from tripstrata.llm.words import family_keys, compute_structure_counts


def plain_structure(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    char_count, symbol_count = len(b"".join(words).decode()), sum(
        map(text.count, "#*$%&|<>")
    )
    return (
        len(words),
        char_count,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_ngrams(text: str, order: int) -> list[str]:
    padded = ngrams.START_MARKER * (order - 1) + text + ngrams.END
    return [padded[i : i + order] for i in range(len(text) + 1)]


def reference_kneser_ney(texts: list[str], order: int, min_count: int):
    """Return an interpolated modified Kneser-Ney probability function, computed recursively."""
    highest_order_grams = [
        gram for text in texts for gram in reference_ngrams(text, order)
    ]
    raw_counts = Counter(
        gram[start:] for gram in highest_order_grams for start in range(order)
    )
    continuation_counts = Counter(gram[1:] for gram in raw_counts)
    counts_by_context = defaultdict(dict)
    counts_of_counts = defaultdict(Counter)
    for gram, count in raw_counts.items():
        count = (
            count
            if len(gram) == order or gram[0] == ngrams.START_MARKER
            else continuation_counts[gram]
        )
        counts_by_context[gram[:-1]][gram[-1]] = count
        counts_of_counts[len(gram)][count] += 1

    def estimate_discounts(size: int) -> list[float]:
        n = counts_of_counts[size]
        if n[1] and n[2] and n[3]:
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    @cache
    def probability(gram: str) -> float:
        if not gram:
            return 1 / 0x110000
        if not (counts := counts_by_context.get(gram[:-1])):
            return probability(gram[1:])
        discounts = estimate_discounts(len(gram))
        total = sum(counts.values())
        discounted = {
            char: count - discounts[min(count, 3)]
            for char, count in counts.items()
            if raw_counts[gram[:-1] + char] >= min_count
        }
        return (
            discounted.get(gram[-1], 0)
            + (total - sum(discounted.values())) * probability(gram[1:])
        ) / total

    return probability


def test_structure_counts_match_reference_on_edge_case_and_random_texts():
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices("ab#é   \n\n\r", k=rng.randrange(60))) for _ in range(2000)
    ]
    for row_slice in (slice(None), slice(0, 3), slice(3, 4), slice(4, 9)):
        assert list(zip(*compute_structure_counts(pa.array(texts)[row_slice]))) == list(
            map(plain_structure, texts[row_slice])
        )


def test_ngrams_are_independent_of_block_boundaries(monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK_CHARACTERS", 2)
    texts = ["", "ab", "é🙂 a longer text", ""]
    ngrams_by_row = defaultdict(list)
    for block in ngrams.iter_ngram_blocks(pa.array(texts), 4):
        for row, gram in zip(
            offsets_to_row_indices(block.offsets),
            block.distinct[block.index],
            strict=True,
        ):
            ngrams_by_row[row].append("".join(map(chr, gram)))
    assert list(ngrams_by_row.values()) == [reference_ngrams(text, 4) for text in texts]


def test_log_probabilities_match_reference_at_any_broadcast_limit(spark, sample_dir):
    sample = sorted(
        rows(read_table(spark, sample_dir, "documents"), "doc_id", "text", "lang")
    )
    train_rows = [*sample[:30], (-1, "", "en"), (-2, "aaaa", None)]
    eval_rows = [
        *train_rows,
        *sample[30:50],
        (-3, "日本 zzz", "en"),
        (-4, "abc", "new"),
        (-5, None, None),
    ]
    reference_models = {
        lang: reference_kneser_ney(
            [text for _, text, doc_lang in train_rows if doc_lang == lang], 4, 2
        )
        for lang in {row[2] for row in eval_rows}
    }
    expected = {
        doc_id: sum(
            math.log(reference_models[lang](gram))
            for gram in reference_ngrams(text or "", 4)
        )
        for doc_id, text, lang in eval_rows
    }
    model = fit_language_model(
        make_documents_from_rows(spark, train_rows), order=4, min_uses=2
    )
    full_broadcast, partial_broadcast, no_broadcast = (
        dict(
            rows(
                compute_log_probabilities(
                    make_documents_from_rows(spark, eval_rows), model, limit
                ),
                "doc_id",
                "log_probability",
            )
        )
        for limit in (10**6, 500, 0)
    )
    assert (
        full_broadcast
        == partial_broadcast
        == no_broadcast
        == pytest.approx(expected, rel=1e-6)
    )


def test_drops_outliers_per_language_and_keeps_duplicates(spark):
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(100)
    )
    short_word_text = " ".join(
        rng.choices("ka lo mi ru te so na pe vi du ha zo".split(), k=100)
    )
    clean = [(n, prose(n, lang=lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    duplicates = [(200 + n, prose(999), "aa") for n in range(30)]
    ambiguous_id_rows = [
        (None, prose(500), "aa"),
        (0, prose(501, lang="cc"), None),
        clean[1],
    ]
    outliers = [
        (0, gibberish, "aa"),
        (None, short_word_text, "aa"),
        (301, gibberish[::-1], "bb"),
    ]
    base_failures = [
        (302, None, None),
        (303, prose(8, 49), "aa"),
        (304, "ka lo mi " * 50, "aa"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(
            spark, clean + duplicates + ambiguous_id_rows + outliers + base_failures
        )
    )
    filtered_df = drop_rule_breakers(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        rows(filtered_df, "doc_id", "text", "lang"),
        clean + duplicates + ambiguous_id_rows,
    )


def test_keeps_clean_documents_when_duplicates_dominate_a_small_language(spark):
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(100)
    )
    clean = [(n, prose(n, lang=lang), lang) for n, lang in enumerate(["aa", "cc"] * 60)]
    duplicates = [(200 + n, prose(999), "aa") for n in range(400)]
    near_duplicates = [
        (n, f"{prose(998, lang='cc')} {prose(n, 2, 'cc')}", "cc")
        for n in range(600, 990)
    ]
    outliers = [(-1, gibberish, "aa"), (-2, gibberish, "cc")]
    filtered_df = drop_rule_breakers(
        make_documents_from_rows(spark, clean + duplicates + near_duplicates + outliers)
    )
    assert sorted(collect_column(filtered_df, "doc_id")) == [
        row[0] for row in clean + duplicates + near_duplicates
    ]


def test_rejects_spam_even_when_duplicated(spark):
    # The symbol spam is synthetic.
    rng = random.Random(0)
    spam = " ".join("".join(rng.choices("#*$%&|<>@~", k=5)) for _ in range(100))
    spam_by_lang = {
        "once": [spam],
        "copied": [spam] * 100,
        "edited": [f"{spam} {n}" for n in range(100)],
    }
    input_rows = [(n, prose(n), lang) for lang in spam_by_lang for n in range(60)]
    input_rows += [
        (-n, text, lang)
        for n, lang in enumerate(spam_by_lang, 1)
        for text in spam_by_lang[lang]
    ]
    results = rows(
        evaluate_document_quality(make_documents_from_rows(spark, input_rows)),
        "doc_id",
        "kept",
        "log_perplexity",
    )
    assert all(is_kept == (doc_id >= 0) for doc_id, is_kept, _ in results)
    assert len({score for doc_id, _, score in results if doc_id in (-1, -2)}) == 1


def test_family_key_is_independent_of_other_rows_in_batch():
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), *map(prose, range(1, 21))]
    keys = family_keys(pa.array(texts)).to_pylist()
    assert keys == [
        family_keys(pa.array(texts)[n : n + 1])[0].as_py() for n in range(len(texts))
    ]
    assert len(set(keys[-20:])) == 20


def test_pretrained_model_rejects_text_in_another_language(spark):
    model = fit_language_model(make_documents(spark, map(prose, range(40))))
    docs = make_documents(spark, [prose(0, lang="cc"), *map(prose, range(100, 120))])
    assert sorted(
        collect_column(drop_rule_breakers(docs, model=model), "doc_id")
    ) == list(range(1, 21))


def test_keeps_high_quality_sample_documents(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    labels = dict(rows(read_table(spark, sample_dir, "labels"), "doc_id", "quality"))
    results = quality_verdicts(spark, sample_dir).collect()
    assert {row[0]: row[1:6] for row in results} == {
        doc_id: plain_structure(text) for doc_id, text in texts.items()
    }
    kept_by_label = defaultdict(list)
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        kept_by_label["failed" if row.base_failed else labels.get(row.doc_id)].append(
            row.kept
        )
    assert set(kept_by_label["failed"]) == {False}
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.7 * len(kept_by_label[0])


def test_evaluates_every_edge_case_row(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS, lang=None).union(
        make_documents(spark, EDGE_CASE_TEXTS[:3], lang="aa")
    )
    kept_flags = collect_column(
        evaluate_document_quality(with_conflicting_columns(docs)), "kept"
    )
    assert Counter(kept_flags) == {False: len(EDGE_CASE_TEXTS) + 2, True: 1}


def test_empty_input(spark):
    assert evaluate_document_quality(make_documents(spark, [])).isEmpty()
