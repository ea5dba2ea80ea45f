"""Near-duplicate detection using SimHash fingerprints matched on shared anchor points."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from tripstrata.llm.arrays import (
    bit_counts,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tripstrata.llm.covering import find_hamming_pairs
from tripstrata.llm.groups import dense_connected_components
from tripstrata.llm.tasks import make_arrow_udf, sanitized_text
from tripstrata.llm.words import split_words
from tripstrata.operators.joins import helper_column, salted_join
from tripstrata.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Unlike column values, the row index within a file also distinguishes exact duplicates.
_ROW_INDEX_COLUMN = "_metadata.row_index"


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash of the bits set in over half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated
    shingles count each time. A text with fewer than ``shingle_words`` words is a single shingle.
    Null texts and texts without words have a fingerprint of zero.
    """
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint",
        make_arrow_udf(docs.sparkSession, fingerprint_fn, "bigint")(sanitized_text()),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Texts without words share one
    component, and duplicate rows are preserved. Rows with null ids are linked as usual, but
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprinted = with_fingerprint(docs, shingle_words).select(
        "doc_id", "fingerprint"
    )
    members = _with_group(fingerprinted, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labelled = salted_join(
        members, component_ids, ["group"], spread=col(_ROW_INDEX_COLUMN)
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, keeping the smallest id.

    All columns are preserved. Rows are keyed by id and text, so ids may be null or duplicated.
    """
    join_key = helper_column("document")
    # A string key lets the join and the deduplication share one shuffle.
    keyed = docs.withColumn(join_key, concat_ws(" ", xxhash64("text"), "doc_id"))
    fingerprinted = with_fingerprint(keyed, shingle_words).select(
        "doc_id", "fingerprint", join_key
    )
    min_id_key = F.min(struct(isnull("doc_id"), "doc_id", join_key))[join_key]
    members = _with_group(fingerprinted, max_distance)
    canonical_keys = members.groupBy("group").agg(min_id_key.alias(join_key))
    canonical_docs = salted_join(
        keyed, canonical_keys, [join_key], "left_semi", row_keys=members
    )
    return canonical_docs.dropDuplicates([join_key]).drop(join_key)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(
        to_list_array(words.values, words.offsets[[0, -1]]), " "
    )
    content = flatten_bytes(joined_words)[0].tobytes()
    word_starts = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    rows = offsets_to_row_indices(offsets)
    shingle_starts = np.arange(len(rows)) + (words.offsets - offsets)[rows]
    shingle_ends = shingle_starts + np.minimum(word_counts, shingle_words)[rows]
    byte_ranges = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(content[start:end], HASH_SEED) for start, end in byte_ranges],
        "<u8",
    )

    set_bit_counts = bit_counts(hashes.view(np.uint8).reshape(-1, 8), offsets)
    bits = np.packbits(
        2 * set_bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())


def _with_group(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component."""
    with Scratch() as scratch:
        fingerprinted = scratch.store(fingerprinted)
        groups = dense_connected_components(
            find_hamming_pairs(fingerprinted, max_distance)
        ).toDF("fingerprint", "group")
        members = salted_join(
            fingerprinted, groups, ["fingerprint"], "left", col(_ROW_INDEX_COLUMN)
        )
        return materialize(
            members.withColumn("group", coalesce("group", "fingerprint"))
        )
