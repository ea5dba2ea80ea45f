"""Document quality scoring with a factorisation machine trained on labelled documents.

The features are hashed words, structural statistics and selected metadata. All features interact,
so the model can learn that a low-quality signal matters less for some types of text.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit, struct, xxhash64

from tripstrata.llm.arrays import (
    byte_counts,
    flatten_bytes,
    splitmix64_mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    segment_sums,
)
from tripstrata.llm.factorisation import (
    Features,
    TrainingConfig,
    fit_factorisation_machine,
    predict_probabilities,
)
from tripstrata.llm.tasks import make_arrow_udf, sanitized_text
from tripstrata.llm.words import split_words, compute_structure_counts
from tripstrata.operators.sampling import sample_by_hash
from tripstrata.sources.scratch import Scratch

MAX_EXAMPLES = 32_768
THRESHOLD = 0.5

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
    list(b".,;:"),
    list(b"!?"),
    list(b"\n"),
    list(b"{}[]()=_/\\"),
)


@dataclass(frozen=True)
class QualityModel:
    """Factorisation machine parameters and the metadata expressions used in training."""

    parameters: np.ndarray
    metadata: Sequence[str]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled by id hash. ``metadata`` lists SQL expressions over the
    documents, treated as categorical features (null is a category). Other labels and null ids are
    ignored. Examples are deduplicated by id, and conflicting labels resolve to the lower one.
    """
    spark = docs.sparkSession
    with Scratch() as scratch:
        labelled = scratch.store(
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .withColumn("draw", xxhash64("doc_id"))
        )
        sampled = scratch.store(sample_by_hash(labelled, "draw", max_examples))
        extract_fn = partial(_extract_packed_features, size=training.features)
        features = make_arrow_udf(spark, extract_fn, "binary")("text", "categories")
        examples = (
            docs.select(
                "doc_id", sanitized_text().alias("text"), _hash_metadata(metadata)
            )
            .join(broadcast(sampled), "doc_id")
            .select("draw", "label", struct("text", "categories").alias("example"))
            .groupBy("draw", "label")
            .agg(F.min("example").alias("example"))
            .select("draw", "label", "example.*")
            .select("draw", "label", features.alias("features"))
        )
        return QualityModel(
            fit_factorisation_machine(scratch.store(examples), training),
            tuple(metadata),
        )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the full text is high quality.

    Null and empty texts are also scored. A model trained on no examples always returns 0.5.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with the schema unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def extract_text_features(
    texts: pa.Array, categories: pa.ListArray, size: int
) -> Features:
    """Build sparse features per text: statistics, then metadata and words in a shared hash space."""
    statistics = _text_statistics(texts)
    n_statistics = statistics.shape[1]
    n_buckets = size - n_statistics

    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    vocab_buckets = (
        _word_hashes(pc.utf8_lower(encoded.dictionary)) % n_buckets
    ).astype(np.int64)
    row_bucket_keys = (
        offsets_to_row_indices(words.offsets) * n_buckets
        + vocab_buckets[encoded.indices.to_numpy()]
    )
    row_bucket_keys, term_counts = np.unique(row_bucket_keys, return_counts=True)
    word_rows, word_buckets = np.divmod(row_bucket_keys, n_buckets)

    category_rows = pc.list_parent_indices(categories).to_numpy()
    category_buckets = categories.flatten().to_numpy() % n_buckets
    statistic_rows, statistic_cols = np.indices(statistics.shape).reshape(2, -1)

    rows = np.concatenate([statistic_rows, category_rows, word_rows])
    indices = np.concatenate(
        [statistic_cols, n_statistics + category_buckets, n_statistics + word_buckets]
    )
    # The square root of term frequency gives the word features unit L2 norm at any text length.
    word_values = np.sqrt(term_counts / np.diff(words.offsets)[word_rows])
    values = np.concatenate(
        [statistics.ravel(), np.ones(len(category_rows)), word_values]
    )
    row_order = np.argsort(rows, kind="stable")
    return Features(
        indices[row_order], values[row_order], lengths_to_offsets(np.bincount(rows))
    )


def _text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a bias term and structural statistics, transformed to roughly unit scale."""
    counts = compute_structure_counts(texts)
    byte_histogram = byte_counts(*flatten_bytes(texts))
    n_bytes = np.maximum(byte_histogram.sum(axis=1), 1)
    n_words = np.maximum(counts.n_words, 1)
    ratios = [
        *(
            byte_histogram[:, byte_class].sum(axis=1) / n_bytes
            for byte_class in _BYTE_CLASSES
        ),
        counts.n_symbols / n_bytes,
        counts.n_repeat_words / n_words,
        counts.n_dup_lines / (byte_histogram[:, ord("\n")] + 1),
    ]
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(counts.n_words) / 5,
            np.log1p(counts.word_chars / n_words) / 2,
            *(4 * np.sqrt(ratio) for ratio in ratios),
        ]
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the SplitMix64 hashes of its (position, byte) pairs."""
    content, offsets = flatten_bytes(words)
    positions = np.arange(len(content)) - np.repeat(offsets[:-1], np.diff(offsets))
    return segment_sums(
        splitmix64_mix((positions * 256 + content + 1).astype(np.uint64)), offsets
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    return array(*hashes).cast("array<bigint>").alias("categories")


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    spark = docs.sparkSession
    score_fn = partial(
        _score_batch, parameters=spark.sparkContext.broadcast(model.parameters)
    )
    return make_arrow_udf(spark, score_fn, "double")(
        sanitized_text(), _hash_metadata(model.metadata)
    )


def _extract_packed_features(
    texts: pa.Array, categories: pa.ListArray, size: int
) -> pa.Array:
    return extract_text_features(texts, categories, size).pack()


def _score_batch(
    texts: pa.Array, categories: pa.ListArray, parameters: Broadcast
) -> pa.Array:
    features = extract_text_features(texts, categories, parameters.value.shape[1])
    return pa.array(predict_probabilities(parameters.value, features))
