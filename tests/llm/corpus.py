"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.session import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi ru te so na pe vi du ha zo".split(),
    "bb": "sch ung ei gk öl ärt ück wz pf eck ff ß".split(),
    "cc": "да ни ко ве ст жу ры мо ля пе щи бу".split(),
}
# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score fingerprint group component_id count key size draw label gram spans kept shard slot "
    "length offset part id n_words node cluster vector categories a.b"
).split()


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "a b c a b c a b c",
    "same line\nsame line\n\n\n same line\nsame line",
    "ÉCOLE école İ ΟΔΟΣ 日本語 🙂 no break wide\x1fsep\0nul \ufdd0\ufdd1\ufdd2",
    "### <b> 100% a|b & $*",
    "12345 67.8",
    "x" * 30_000,
    prose(0, 30_000),
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "aa"
) -> DataFrame:
    return make_documents_from_rows(
        spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    )


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang)`` tuples."""
    full_rows = [(*row, None, None if row[1] is None else len(row[1])) for row in rows]
    return create_local_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def reference_component_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
