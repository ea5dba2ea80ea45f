"""Document filtering by structural heuristics and per-language perplexity bounds.

Garbled text has unusually high perplexity and templated text unusually low, so each language has
both a lower and an upper bound. The model is character-level, but perplexity is normalised per
word so that padding words with predictable characters does not lower it.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    rint,
    struct,
    xxhash64,
)

from tripstrata.llm.kneser_ney import (
    ORDER,
    LanguageModel,
    fit_language_model,
    lang_or_undetermined,
    compute_log_probabilities,
)
from tripstrata.llm.tasks import make_arrow_udf, sanitized_text
from tripstrata.llm.words import StructureCounts, family_keys, compute_structure_counts
from tripstrata.operators.joins import helper_column, lookup_join

# Relative bin width of the log perplexity histogram used to compute quartiles over all families.
_LOG_BIN_WIDTH = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    A language's bounds extend ``fence`` spreads beyond its log perplexity quartiles, on a log scale.
    The spread is twice the distance from the median to the nearer quartile, so outliers on one side
    cannot inflate it. The bounds always extend at least a factor of ``least_ratio`` beyond the
    quartiles, so a narrow interquartile range does not cause normal texts to be rejected.

    A family (a cluster of exact and near duplicates) counts as one text in both the model and the
    quartiles, so duplication cannot make low-quality text look normal or clean text look templated.

    N-grams need ``min_uses`` occurrences, so garbled text cannot score well on its own n-grams.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = ORDER
    min_uses: int = 2
    fence: float = 3.0
    least_ratio: float = 1.3


def evaluate_document_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each (``doc_id``, ``text``, ``lang``) row.

    - ``n_words`` and ``word_chars``: number of words and of code points in those words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in a word trigram that occurs more than once in the text.
    - ``base_failed``: too few words or too many repeated words. True for null and empty texts.
    - ``log_perplexity``: per word, counting end-of-text as a word. It must be between ``band_low``
      and ``band_high``, which are computed per language from texts that pass the base checks.

    If no model is given, one is fitted on ``docs``. Documents without a language are treated as a
    single language. Duplicate rows are preserved, and ids are only passed through.
    """
    return _apply_quality_rules(docs.select("doc_id", "text", "lang"), rules, model)


def drop_rule_breakers(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the full rows that pass ``evaluate_document_quality``. Ids may be null or repeated."""
    join_key = helper_column("document")
    keyed = docs.withColumn(
        join_key, struct("doc_id", "lang", xxhash64("text").alias("text_hash"))
    )
    evaluated = _apply_quality_rules(
        keyed.select(join_key, "text", "lang"), rules, model
    )
    rejected_keys = evaluated.filter("NOT kept").select(join_key).distinct()
    return lookup_join(
        keyed, rejected_keys, [join_key], "left_anti", row_keys=evaluated
    ).drop(join_key)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, model: LanguageModel | None
) -> DataFrame:
    counts_schema = ", ".join(f"{name} bigint" for name in StructureCounts._fields)
    counts = make_arrow_udf(docs.sparkSession, _compute_structure_array, counts_schema)(
        sanitized_text()
    )
    family_key = make_arrow_udf(docs.sparkSession, family_keys, "bigint")(
        sanitized_text()
    )
    docs = docs.withColumns({"lang": lang_or_undetermined(), "family": family_key})
    with_metrics = docs.withColumns(
        {name: counts[name] for name in StructureCounts._fields}
    ).withColumn(
        "base_failed",
        (col("n_words") < rules.min_words)
        | (100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")),
    )
    model = model or _fit_family_weighted_model(docs, rules)
    scored = (
        compute_log_probabilities(with_metrics, model)
        .withColumn(
            "log_perplexity",
            expr(f"greatest(-log_probability / (n_words + 1), {_LOG_BIN_WIDTH})"),
        )
        .drop("log_probability")
    )
    bounds = _compute_perplexity_bounds(scored.filter("NOT base_failed"), rules)
    passes_rules = expr(
        "NOT base_failed AND log_perplexity BETWEEN band_low AND band_high"
    )
    with_bounds = lookup_join(scored, bounds, ["lang"], "left", col("log_perplexity"))
    return with_bounds.withColumn("kept", passes_rules).drop("lang", "family")


def _fit_family_weighted_model(docs: DataFrame, rules: QualityRules) -> LanguageModel:
    """Fit a language model on all texts, giving each ``family`` a total weight of one."""
    family_sizes = (
        docs.groupBy("lang", "family")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_sizes = lookup_join(docs, family_sizes, ["lang", "family"], "left").fillna(
        {"copies": 1}
    )
    return fit_language_model(with_sizes, rules.order, rules.min_uses, copies="copies")


def _compute_perplexity_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the lower and upper log perplexity bounds for each language."""
    families = scored.groupBy("lang", "family").agg(
        F.min("log_perplexity").alias("log_perplexity")
    )
    spread = expr("2 * least(middle - low, high - middle)")
    margin = greatest(rules.fence * spread, log(lit(rules.least_ratio)))
    return _compute_log_quartiles(families).select(
        "lang",
        exp(col("low") - margin).alias("band_low"),
        exp(col("high") + margin).alias("band_high"),
    )


def _compute_log_quartiles(scored: DataFrame) -> DataFrame:
    """Compute the log of each language's quartiles from a histogram of a few thousand bins."""
    log_bin = rint(log("log_perplexity") / _LOG_BIN_WIDTH) * _LOG_BIN_WIDTH
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    quartiles = [
        expr(f"min(if(share >= {n / 4}, step, NULL)) AS {name}")
        for n, name in enumerate(("low", "middle", "high"), 1)
    ]
    histogram = scored.groupBy("lang", log_bin.alias("step")).count()
    return histogram.withColumn("share", cdf).groupBy("lang").agg(*quartiles)


def _compute_structure_array(texts: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        compute_structure_counts(texts), StructureCounts._fields
    )
