"""Per-language character n-gram models with interpolated modified Kneser-Ney smoothing.

Spark counts every n-gram in the corpus and estimates the model, following Chen and Goodman, "An
Empirical Study of Smoothing Techniques for Language Modeling" (1998). Model size is unbounded. The
most frequent entries are broadcast as a sorted array of hashes and looked up by binary search; the
remaining entries are fetched with a join. The broadcast threshold does not affect the scores.

Character models suit this task better than word models: they need no vocabulary or whitespace, and
a word model that scores its own training corpus mostly measures how often a text is duplicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    inline,
    left,
    lit,
    log,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    rint,
    rpad,
    sequence,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripstrata.llm import ngrams
from tripstrata.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    segment_sums,
)
from tripstrata.llm.ngrams import WILDCARD_MARKER, START_MARKER, ending
from tripstrata.llm.tasks import make_arrow_udf, sanitized_text
from tripstrata.operators.joins import (
    broadcast_if_small,
    helper_column,
    lookup_join,
    salted_join,
)
from tripstrata.sources.scratch import Scratch, materialize

ORDER = 4
# Maximum number of model entries to broadcast, at 16 bytes each.
MAX_BROADCAST_ENTRIES = 2_000_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Logarithms are stored as integer multiples of this unit, so sums are independent of addition order.
_FIXED_POINT_UNIT = 2.0**-24
_UNIFORM_PROBABILITY = 1 / 0x110000
_LOG_UNIFORM = round(math.log(_UNIFORM_PROBABILITY) / _FIXED_POINT_UNIT)
_PARTIAL_SCORE_SCHEMA = (
    "struct<known: bigint, wanted: array<struct<key: bigint, times: bigint>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model as a table that can be saved and reloaded, with one entry per n-gram or context.

    ``key`` is the entry's hash and ``uses`` is its corpus frequency. For an n-gram, ``value`` is
    its log probability and ``gain`` is the increase over the backoff estimate. For a context, both
    are the log of its backoff weight.
    """

    entries: DataFrame
    order: int


def fit_language_model(
    docs: DataFrame, order: int = ORDER, min_uses: int = 1, copies: str | None = None
) -> LanguageModel:
    """Fit one model per ``lang`` on each document's full ``text``. Null ``lang`` is treated as ``und``.

    N-grams seen fewer than ``min_uses`` times are pruned, and their probability mass goes to backoff.
    ``copies`` names a column of duplicate counts; each text is weighted by the inverse of its count.
    """
    with Scratch() as scratch:
        counts = ngrams.count_ngrams(
            docs.withColumn("lang", lang_or_undetermined()), order, copies=copies
        )
        grams = scratch.store(_adjusted_counts(counts, order))
        grams = _interpolate(
            scratch.store(_apply_discounts(grams, order, min_uses)), order
        )
        ngram_entries = grams.filter(f"uses >= {min_uses}").select(
            "lang",
            "gram",
            "uses",
            _fixed_point_log("probability").alias("value"),
            (
                _fixed_point_log("probability")
                - _fixed_point_log("backoff")
                - _fixed_point_log("lower")
            ).alias("gain"),
        )
        context_entries = grams.filter("opens_context AND backoff < 1").select(
            "lang",
            rpad("context", order, WILDCARD_MARKER),
            "context_uses",
            _fixed_point_log("backoff"),
            _fixed_point_log("backoff"),
        )
        key_udf = make_arrow_udf(docs.sparkSession, _entry_keys, "bigint")
        entries = ngram_entries.union(context_entries).withColumn(
            "key", key_udf("gram", "lang")
        )
        return LanguageModel(
            materialize(entries.drop("lang", "gram").sortWithinPartitions("key")), order
        )


def compute_log_probabilities(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Replace ``text`` with its ``log_probability`` (natural log) under the model for its ``lang``.

    The end-of-text marker counts as a character, so empty and null texts also get a probability.
    Languages missing from the model use a uniform distribution over all code points.
    """
    spark = docs.sparkSession
    num_entries = model.entries.count()
    fits_broadcast = num_entries <= broadcast_entries
    top_entries = (
        model.entries
        if fits_broadcast
        else _most_frequent_entries(model.entries, broadcast_entries)
    )
    table = top_entries.select("key", "value").toArrow().sort_by("key")
    arrays = spark.sparkContext.broadcast(
        (table["key"].to_numpy(), table["value"].to_numpy())
    )

    score_fn = partial(
        _partial_scores, arrays=arrays, order=model.order, ask=not fits_broadcast
    )
    score_udf = make_arrow_udf(
        spark, score_fn, _PARTIAL_SCORE_SCHEMA, ngrams.SLICE_SIZE
    )
    row_id_col, score_col, gain_col = map(helper_column, ("row", "score", "rest"))
    new_columns = {
        row_id_col: monotonically_increasing_id(),
        score_col: score_udf(sanitized_text(), lang_or_undetermined()),
    }
    scored = materialize(docs.withColumns(new_columns).drop("text"))
    total = col(score_col)["known"]
    if not fits_broadcast:
        requests = scored.select(row_id_col, inline(col(score_col)["wanted"]))
        matches = salted_join(
            requests, model.entries, ["key"], spread=xxhash64(row_id_col)
        )
        gains = matches.groupBy(row_id_col).agg(
            expr("sum(times * gain)").alias(gain_col)
        )
        scored = scored.join(broadcast_if_small(gains), row_id_col, "left")
        total += coalesce(gain_col, lit(0))
    return scored.withColumn("log_probability", total * _FIXED_POINT_UNIT).drop(
        row_id_col, score_col, gain_col
    )


def lang_or_undetermined() -> Column:
    """Return the ``lang`` column with nulls replaced by ``und`` (undetermined)."""
    return make_valid_utf8(coalesce("lang", lit("und")))


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Count n-grams of every ``size``, using continuation counts (distinct predecessors) for lower orders.

    N-grams at the start of a text have no real predecessors, so they keep their raw counts.
    """
    size = col("size")
    return (
        counts.withColumn("size", explode(sequence(lit(1), lit(order))))
        .groupBy("lang", "size", ending("gram", size + 1, order).alias("longer"))
        .agg(F.sum("count").alias("uses"))
        .groupBy("lang", "size", ending("longer", size, order).alias("gram"))
        .agg(F.sum("uses").alias("uses"), count("*").alias("predecessors"))
        .withColumn(
            "count",
            when(
                (size == order) | col("gram").contains(START_MARKER), col("uses")
            ).otherwise(col("predecessors")),
        )
        .drop("predecessors")
    )


def _apply_discounts(grams: DataFrame, order: int, min_uses: int) -> DataFrame:
    """Add each n-gram's discounted probability (``own``) and its context's ``backoff`` weight.

    A context has at most one n-gram per distinct character, which bounds the window partition size.
    """
    count_of_counts = [count_if(col("count") == k) for k in range(5)]
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = [
        k
        - (k + 1)
        * base_discount
        * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    ]
    is_valid = (estimates[0] > 0) & (estimates[1] > 0) & (estimates[2] > 0)
    discounts_expr = when(is_valid, array(*estimates)).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    discounts = grams.groupBy("lang", "size").agg(discounts_expr.alias("discounts"))

    bucket = expr(f"if(uses < {min_uses}, 0, int(least(count, 3)))")
    discount = when(bucket == 0, col("count")).otherwise(
        element_at("discounts", bucket)
    )
    context_window = Window.partitionBy("lang", "context")
    total = F.sum("count").over(context_window)
    total_discount = F.sum(when(bucket == 0, col("count")).otherwise(0)).over(
        context_window
    ) + sum(
        col("discounts")[k - 1] * count_if(bucket == k).over(context_window)
        for k in (1, 2, 3)
    )
    return (
        lookup_join(grams, discounts, ["lang", "size"])
        .withColumn("context", left("gram", lit(order - 1)))
        .withColumns(
            {
                "own": (col("count") - discount) / total,
                "backoff": total_discount / total,
                "context_uses": F.sum("uses").over(context_window),
                "opens_context": col("gram") == F.min("gram").over(context_window),
            }
        )
        .drop("count", "discounts")
    )


def _interpolate(grams: DataFrame, order: int) -> DataFrame:
    """Add the interpolated ``probability`` and the next lower order's probability (``lower``)."""
    probability = expr("own + backoff * lower")
    unigrams = grams.filter("size = 1").withColumn("lower", lit(_UNIFORM_PROBABILITY))
    levels = [unigrams.withColumn("probability", probability)]
    for size in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "lang", "gram AS ending", "probability AS lower"
        )
        levels.append(
            grams.filter(f"size = {size}")
            .withColumn("ending", ending("gram", lit(size - 1), order))
            .join(lower_order, ["lang", "ending"])
            .drop("ending")
            .withColumn("probability", probability)
        )
    return reduce(DataFrame.unionByName, levels)


def _fixed_point_log(col_name: str) -> Column:
    return rint(log(col_name) / _FIXED_POINT_UNIT).cast("bigint")


def _most_frequent_entries(entries: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent entries, using a histogram to pick the cutoff."""
    bucket = floor(8 * log2("uses"))
    for cutoff, bucket_size in sorted(
        entries.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return entries.filter(bucket > cutoff)
    return entries


def _keys(grams: np.ndarray, lang: str) -> np.ndarray:
    return ngrams.hash_ngrams(grams, xxh64_intdigest(lang.encode())).view(np.int64)


def _entry_keys(grams: pa.Array, langs: pa.Array) -> pa.Array:
    codes = ngrams.ngrams_to_matrix(grams)
    keys = np.empty(len(grams), np.int64)
    for lang, rows in ngrams.group_by_language(langs):
        keys[rows] = _keys(codes[rows], lang)
    return pa.array(keys)


def _partial_scores(
    texts: pa.Array, langs: pa.Array, arrays: Broadcast, order: int, ask: bool
) -> pa.StructArray:
    """Score each text using the broadcast entries, and list the missing keys if ``ask`` is true."""
    scores = np.zeros(len(texts), np.int64)
    requests = [np.empty((3, 0), np.int64)]
    for lang, rows in ngrams.group_by_language(langs):
        for block in ngrams.iter_ngram_blocks(texts.take(rows), order):
            log_probs, misses = _back_off(block.distinct, lang, *arrays.value)
            scores[rows] += segment_sums(log_probs[block.index], block.offsets)
            if ask:
                requests.extend(_build_lookup_requests(block, rows, misses))
    request_rows, keys, counts = np.hstack(requests)
    sort_order = np.argsort(request_rows)
    lookups = pa.StructArray.from_arrays(
        [keys[sort_order], counts[sort_order]], ["key", "times"]
    )
    offsets = lengths_to_offsets(np.bincount(request_rows, minlength=len(texts)))
    return pa.StructArray.from_arrays(
        [scores, to_list_array(lookups, offsets)], ["known", "wanted"]
    )


def _back_off(
    grams: np.ndarray, lang: str, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each n-gram's log probability, plus the n-gram indices and keys missed by each lookup."""
    log_probs = np.zeros(len(grams), np.int64)
    misses = []

    def accumulate_matches(queries: np.ndarray, gram_indices: np.ndarray) -> np.ndarray:
        hashes = _keys(queries, lang)
        positions = np.searchsorted(keys, hashes)
        found = positions < len(keys)
        found[found] = keys[positions[found]] == hashes[found]
        log_probs[gram_indices[found]] += values[positions[found]]
        misses.append((gram_indices[~found], hashes[~found]))
        return found

    unmatched = np.arange(len(grams))
    for position in range(grams.shape[1]):
        found = accumulate_matches(grams, unmatched)
        grams = grams[~found]
        unmatched = unmatched[~found]
        contexts = grams.copy()
        contexts[:, -1] = ord(WILDCARD_MARKER)
        accumulate_matches(contexts, unmatched)
        grams[:, position] = ord(WILDCARD_MARKER)
    log_probs[unmatched] += _LOG_UNIFORM
    return log_probs, misses


def _build_lookup_requests(
    block: ngrams.NgramBlock, rows: np.ndarray, misses: list
) -> Iterator[np.ndarray]:
    """Yield the text row indices, keys and occurrence counts for each set of lookup misses."""
    num_distinct = len(block.distinct)
    is_miss = np.isin(block.index, misses[0][0], kind="table")
    pair_ids = (
        offsets_to_row_indices(block.offsets)[is_miss] * num_distinct
        + block.index[is_miss]
    )
    pair_ids, counts = np.unique(pair_ids, return_counts=True)
    text_indices, gram_indices = np.divmod(pair_ids, num_distinct)
    for missed_indices, keys in misses:
        mask = np.isin(gram_indices, missed_indices, kind="table")
        request_keys = keys[np.searchsorted(missed_indices, gram_indices[mask])]
        yield np.stack([rows[text_indices[mask]], request_keys, counts[mask]])
