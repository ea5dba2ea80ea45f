"""Character n-gram extraction, counting in Spark, and hashing for lookups.

Each text is left-padded with ``START_MARKER`` and terminated by a single ``END``, giving one n-gram
per character plus one for the end of the text. Lower-order n-grams are left-padded to full width
with ``WILDCARD_MARKER``.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, lpad, right

from tripstrata.llm.arrays import split_bytes, splitmix64_mix, lengths_to_offsets
from tripstrata.llm.tasks import map_slices, sanitized_text

# Unicode noncharacters, reserved for internal use. Any in the input are replaced with U+FFFD.
START_MARKER = "\ufdd0"
END = "\ufdd1"
WILDCARD_MARKER = "\ufdd2"

# Use larger slices here, since each language in a slice is processed separately.
SLICE_SIZE = 16 << 20
BLOCK_CHARACTERS = 2 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Fixed-point scale for fractional counts, so sums are independent of addition order.
_PARTS = 1 << 30


class NgramBlock(NamedTuple):
    """A block of dictionary-encoded n-grams from a batch of texts. A text may span several blocks."""

    distinct: np.ndarray  # Code points of the distinct n-grams, one n-gram per row.
    index: np.ndarray  # Row in ``distinct`` for each text position.
    offsets: np.ndarray  # Start offset of each text in ``index``.


def count_ngrams(
    docs: DataFrame,
    order: int,
    prepare: Callable[[pa.Array], pa.Array] | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Return the exact ``count`` of each ``gram`` of length ``order`` per ``lang`` (must be non-null).

    ``prepare`` preprocesses the texts. ``copies`` names a column by which each text's counts are
    divided; the totals are rounded up, so no n-gram is lost.
    """
    partial_counts = map_slices(
        docs.select("lang", copies or lit(1), sanitized_text()),
        partial(_count, order=order, prepare=prepare),
        "lang string, gram string, count bigint, parts bigint",
        SLICE_SIZE,
    )
    total = expr(f"sum(count) + (sum(parts) + {_PARTS - 1}) div {_PARTS}")
    return partial_counts.groupBy("lang", "gram").agg(total.alias("count"))


def ending(gram_col: str, size: Column, order: int) -> Column:
    """Return an n-gram's suffix of length ``size``, left-padded to ``order`` with wildcards."""
    return lpad(right(gram_col, size), order, WILDCARD_MARKER)


def iter_ngram_blocks(texts: pa.Array, order: int) -> Iterator[NgramBlock]:
    """Yield all n-grams of the texts in blocks of bounded size."""
    codes = code_points(
        "".join(
            START_MARKER * (order - 1) + _sanitise_markers(text) + END
            for text in texts.to_pylist()
        )
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    for start in range(0, len(codes) - order + 1, BLOCK_CHARACTERS):
        block_codes = codes[start : start + BLOCK_CHARACTERS + order - 1]
        windows = np.lib.stride_tricks.sliding_window_view(block_codes, order)
        hashes = windows[:, 0].astype(np.uint64)
        for column in windows.T[1:]:
            hashes *= _HASH_MULTIPLIER
            hashes += column
        positions = np.flatnonzero(windows[:, -1] != ord(START_MARKER))
        index, unique_hashes = pd.factorize(hashes[positions], size_hint=1 << 16)
        unique_positions = np.empty(len(unique_hashes), np.int64)
        unique_positions[index] = positions
        yield NgramBlock(windows[unique_positions], index, offsets.clip(0, len(index)))
        offsets = offsets - len(index)


def group_by_language(langs: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each language with its row indices."""
    encoded = langs.dictionary_encode()
    lang_indices = encoded.indices.to_numpy()
    for lang_index, lang in enumerate(encoded.dictionary.to_pylist()):
        yield lang, np.flatnonzero(lang_indices == lang_index)


def hash_ngrams(grams: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each row of code points."""
    hashes = np.zeros(len(grams), np.uint64) + seed
    for column in grams.T:
        hashes = (hashes + column) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return splitmix64_mix(hashes)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngrams_to_matrix(grams: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length n-grams to a matrix of code points, one n-gram per row."""
    return code_points("".join(grams.to_pylist())).reshape(len(grams), -1)


def _sanitise_markers(text: str) -> str:
    for marker in (START_MARKER, END, WILDCARD_MARKER):
        text = text.replace(marker, "\ufffd")
    return text


def _count(
    langs: pa.Array,
    copies: pa.Array,
    texts: pa.Array,
    order: int,
    prepare: Callable | None,
) -> Iterator[list]:
    texts = prepare(texts) if prepare else texts
    weights = (_PARTS // copies.to_numpy()).clip(1).astype(np.float64)
    for lang, rows in group_by_language(langs):
        for block in iter_ngram_blocks(texts.take(rows), order):
            grams = block.distinct
            byte_lengths = order + sum(
                (grams >= threshold).sum(axis=1) for threshold in (0x80, 0x800, 0x10000)
            )
            utf8_bytes = grams.tobytes().decode("utf-32-le").encode()
            gram_strings = split_bytes(utf8_bytes, lengths_to_offsets(byte_lengths))
            scaled_counts = np.bincount(
                block.index, np.repeat(weights[rows], np.diff(block.offsets))
            )
            yield [
                pa.repeat(lang, len(grams)),
                gram_strings,
                *np.divmod(scaled_counts.astype(np.int64), _PARTS),
            ]
