"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the dataset directory.
Its result is checkpointed to Parquet, so executor loss never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripstrata.llm.pii import redact_pii
from tripstrata.llm.quality_classifier import drop_low_quality
from tripstrata.llm.quality_rules import drop_rule_breakers
from tripstrata.llm.queries import (
    train_quality_model,
    read_table,
    pack_training_sequences,
)
from tripstrata.llm.simhash import drop_near_duplicates
from tripstrata.sources.scratch import Scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or a perplexity outlier."""
    return drop_rule_breakers(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5. Keep all of them if there are no labels.

    The model is trained on the dataset's labelled documents rather than on ``docs``, because
    the quality rules have already removed most negative examples.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for stage_index, (_, stage) in enumerate(STAGES):
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_docs)
        return scratch.keep(docs)


def main() -> None:
    """Run the pipeline and write the packed chunks to a new Parquet table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
