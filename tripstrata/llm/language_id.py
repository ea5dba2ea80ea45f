"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters are interleaved so that every
slot holds one bit per language, and a few probes give a bitmask of all languages containing an
n-gram. A text is assigned the language with the most matches, corrected for false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    make_valid_utf8,
)

from tripstrata.llm import ngrams
from tripstrata.llm.arrays import bit_counts
from tripstrata.llm.tasks import make_arrow_udf, map_groups, sanitized_text
from tripstrata.operators.joins import helper_column, lookup_join
from tripstrata.sources.scratch import Scratch, materialize

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
MIN_RELATIVE_FREQUENCY = 2e-5
BLOOM_FILTER_BITS = 1 << 20
NUM_HASHES = 3
# Languages per 32 MB broadcast. Additional languages require extra passes over the texts.
LANGUAGES_PER_PASS = 256

_PREDICTION_SCHEMA = "struct<score: double, seniority: bigint, lang: string>"


@dataclass(frozen=True)
class LanguageFilters:
    """A table of Bloom filters that can be saved and reloaded, and the n-gram sizes used to fit it.

    Each ``lang`` has its filter's ``bits`` and its training data size in ``characters``.
    """

    filters: DataFrame
    sizes: Sequence[int]


def fit_language_filters(
    docs: DataFrame,
    sizes: Sequence[int] = NGRAM_SIZES,
    min_share: float = MIN_RELATIVE_FREQUENCY,
) -> LanguageFilters:
    """Fit one Bloom filter per non-null ``lang`` on each document's full ``text``.

    A filter contains the n-grams with a relative frequency of at least ``min_share`` in its
    language. This excludes foreign-language quotations and limits each filter to ``1 / min_share``
    n-grams of each size, regardless of corpus size.
    """
    order = max(sizes)
    labelled = docs.filter("lang IS NOT NULL").withColumn(
        "lang", make_valid_utf8("lang")
    )
    with Scratch() as scratch:
        counts = scratch.store(
            ngrams.count_ngrams(labelled, order, prepare=_normalise_texts)
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("characters"))
        frequent_grams = (
            lookup_join(counts, totals, ["lang"])
            .withColumn("size", explode(lit(list(sizes))))
            .groupBy(
                "lang",
                "characters",
                ngrams.ending("gram", col("size"), order).alias("gram"),
            )
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= min_share * col("characters"))
            .drop("count")
        )
        schema = "lang string, characters bigint, bits binary"
        return LanguageFilters(
            materialize(
                map_groups(frequent_grams, ["lang"], _build_bloom_filter, schema)
            ),
            sizes,
        )


def with_language(
    docs: DataFrame,
    model: LanguageFilters,
    languages_per_pass: int = LANGUAGES_PER_PASS,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams in that language.

    The prediction uses the full text and no other column. Ties go to the language with more
    training data. The result is ``und`` with a score of 0 if the text is null or has no letters,
    or if the model has no languages.
    """
    spark = docs.sparkSession
    ranked_langs = model.filters.select("characters", "lang").orderBy(
        desc("characters"), "lang"
    )
    best_col = helper_column("best")
    docs = docs.withColumn(best_col, lit(None).cast(_PREDICTION_SCHEMA))
    for pass_index, batch in enumerate(
        batched(ranked_langs.collect(), languages_per_pass)
    ):
        sliced = _BitSlicedFilters(model, [row.lang for row in batch])
        predict_fn = partial(
            _predict_language,
            sliced=spark.sparkContext.broadcast(sliced),
            seniority=-pass_index,
        )
        prediction = make_arrow_udf(spark, predict_fn, _PREDICTION_SCHEMA)(
            sanitized_text()
        )
        docs = (materialize(docs) if pass_index else docs).withColumn(
            best_col, greatest(col(best_col), prediction)
        )
    return docs.withColumns(
        {
            "lang_pred": coalesce(col(best_col)["lang"], lit(UNDETERMINED)),
            "score": coalesce(col(best_col)["score"], lit(0.0)),
        }
    ).drop(best_col)


class _BitSlicedFilters:
    """Bloom filters for a batch of languages, transposed so each slot holds one bit per language."""

    def __init__(self, model: LanguageFilters, langs: list[str]):
        rows = (
            model.filters.filter(col("lang").isin(langs))
            .select("lang", "bits")
            .collect()
        )
        self.langs, self.sizes = langs, model.sizes
        self.masks = np.zeros((BLOOM_FILTER_BITS, (len(langs) + 7) // 8), np.uint8)
        self.false_positives = np.zeros(len(langs))
        for lang, packed_bits in rows:
            lang_index = langs.index(lang)
            bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
            self.masks[:, lang_index // 8] |= bits << (lang_index % 8)
            self.false_positives[lang_index] = bits.mean() ** NUM_HASHES

    def true_shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the n-gram hit rate for each text and language, corrected for false positives."""
        order = max(self.sizes)
        hits = np.zeros((len(texts), len(self.langs)))
        lookups = np.zeros((len(texts), 1))
        for block in ngrams.iter_ngram_blocks(texts, order):
            for size in sorted(self.sizes, reverse=True):
                block.distinct[:, : order - size] = ord(ngrams.WILDCARD_MARKER)
                lang_masks = np.bitwise_and.reduce(
                    self.masks[_bit_positions(block.distinct)]
                )
                block_hits = bit_counts(
                    lang_masks.take(block.index, axis=0), block.offsets
                )
                hits += block_hits[:, : len(self.langs)]
                lookups[:, 0] += np.diff(block.offsets)
        return (
            (hits / lookups - self.false_positives) / (1 - self.false_positives)
        ).clip(0, 1)


def _predict_language(
    texts: pa.Array, sliced: Broadcast, seniority: int
) -> pa.StructArray:
    scores = sliced.value.true_shares(_normalise_texts(texts))
    langs = pa.array(sliced.value.langs).take(scores.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [scores.max(axis=1), np.full(len(texts), seniority), langs],
        ["score", "seniority", "lang"],
        mask=pc.invert(pc.match_substring_regex(texts, r"\p{L}")),
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each text and pad it with spaces so its first and last words have word boundaries."""
    return pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")


def _bit_positions(grams: np.ndarray) -> np.ndarray:
    """Return each n-gram's bit position for every probe, using different bits of a single hash."""
    hashes = ngrams.hash_ngrams(grams)
    return np.stack(
        [
            hashes // BLOOM_FILTER_BITS**probe % BLOOM_FILTER_BITS
            for probe in range(NUM_HASHES)
        ]
    ).view(np.int64)


def _build_bloom_filter(usual: pa.Table) -> list:
    bits = np.zeros(BLOOM_FILTER_BITS, bool)
    bits[_bit_positions(ngrams.ngrams_to_matrix(usual["gram"]))] = True
    return [usual["lang"][:1], usual["characters"][:1], [np.packbits(bits).tobytes()]]
