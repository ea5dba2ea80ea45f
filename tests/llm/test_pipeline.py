"""End-to-end tests for the corpus pipeline. All PII in the test data is synthetic."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpus import prose, make_documents_from_rows, with_conflicting_columns
from tripstrata.llm.queries import load_tokenizer
from tripstrata.session import create_local_df


def write_dataset(spark, dataset_dir, docs: list[tuple], labels: list[tuple]) -> str:
    with_conflicting_columns(make_documents_from_rows(spark, docs)).write.parquet(
        str(dataset_dir / "documents.parquet")
    )
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(str(dataset_dir / "labels.parquet"))
    return str(dataset_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = {n: prose(n) for n in range(60)} | {60: prose(60, 5000), None: prose(61)}
    low_quality = {100 + n: prose(100 + n).replace("a ", "a| ") for n in range(20)}
    too_short = {200: None, 201: "", 202: prose(202, 20)}
    duplicates = {300: clean[1], 301: f"{clean[60]} ka"}
    with_pii = {400: f"{prose(400, 300)} ka@lo.mi {prose(401)}"}
    texts = [
        *(clean | low_quality | too_short | duplicates | with_pii).items(),
        (2, clean[2]),
    ]
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in low_quality]
    dataset_dir = write_dataset(
        spark, tmp_path, [(*row, None) for row in texts], labels
    )

    tokens_by_doc = {}
    for _, doc_id, ids in sorted(
        rows(corpus_pipeline.run(spark, dataset_dir), "piece", "doc_id", "ids"),
        key=lambda row: row[0],
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    codec = load_tokenizer("byte_bpe_50k").codec
    decoded = codec.decode(pa.array([ids[:-1] for ids in tokens_by_doc.values()]))
    redacted = {400: with_pii[400].replace("ka@lo.mi", "[EMAIL]")}
    assert dict(zip(tokens_by_doc, decoded.to_pylist())) == clean | redacted


def test_stages_handle_empty_input_and_preserve_document_schema(spark, tmp_path):
    dataset_dir = write_dataset(spark, tmp_path, [], [])
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    results = [stage(spark, docs, dataset_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
