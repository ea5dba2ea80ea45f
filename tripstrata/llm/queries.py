"""Queries that run each corpus operator on a full dataset with production settings.

The dataset directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Large
outputs are reported as digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tripstrata.llm.bpe import TokenizerFile, decode_documents, encode_documents
from tripstrata.llm.embedding_dedup import group_similar_embeddings
from tripstrata.llm.language_id import fit_language_filters, with_language
from tripstrata.llm.packing import pack_documents
from tripstrata.llm.pii import with_pii_spans
from tripstrata.llm.quality_classifier import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from tripstrata.llm.quality_rules import evaluate_document_quality
from tripstrata.llm.sharding import write_shards
from tripstrata.llm.simhash import near_duplicate_groups
from tripstrata.sources.scratch import new_workspace
from tripstrata.sources.storage import join

SHARDS = 24
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
# PII types that are counted and included in the span digest.
BASE_KINDS = ("email", "ip", "card", "phone")
# Metadata features for the quality model: length bucket and whether the text has non-ASCII
# characters. Source and language are excluded to avoid biasing the scores.
QUALITY_METADATA = (
    "floor(log2(1 + coalesce(length(text), 0)))",
    "coalesce(octet_length(text) > length(text), false)",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def load_tokenizer(name: str, directory: str | None = None) -> TokenizerFile:
    """Return the tokenizer ``<name>.json`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return TokenizerFile(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], f"{name}.json")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on two thirds of the dataset's labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), labels, QUALITY_METADATA
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of byte-level BPE tokens, with a checksum for each piece."""
    pieces = pack_documents(
        docs, load_tokenizer("byte_bpe_50k"), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality_score(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer("word_bpe_49k")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count and return a manifest of the output.

    ``size`` is the text length in bytes plus eight for the id. ``grown_shard`` is always null
    because adding a shard would reassign most rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return write_shards(docs, join(new_workspace(spark), "shards"), SHARDS).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 8 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return pack_training_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine threshold 0.9 and the smallest id in its group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts for ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's structure counts, perplexity and whether it passes the rules."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_perplexity", "band_low", "band_high"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters fitted without the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = with_language(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
