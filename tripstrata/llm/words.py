"""Vectorised word tokenisation and text structure statistics.

A word is a run of characters other than ASCII whitespace.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripstrata.llm.arrays import (
    byte_counts,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tripstrata.llm.ngrams import hash_ngrams

WHITE_SPACE = b" \t\n\v\f\r"
# Characters that are common in markup, tables and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"
# Shingle size: about four words, and a whole number of 64-bit integers.
PHRASE_BYTES = 24

_CHARACTER_STARTS = [
    byte for byte in range(256) if byte not in WHITE_SPACE and byte >> 6 != 0b10
]


class Words(NamedTuple):
    """A flat, ordered array of the words in a batch of texts, with each text's start offset."""

    values: pa.Array
    offsets: np.ndarray


class StructureCounts(NamedTuple):
    """Per-text structure counts for a batch of texts."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words."""
    parts = pc.ascii_split_whitespace(texts)
    return _filter_words(parts, pc.greater(pc.binary_length(parts.flatten()), 0))


def compute_structure_counts(texts: pa.Array) -> StructureCounts:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(texts)
    byte_histogram = byte_counts(*flatten_bytes(texts))
    return StructureCounts(
        n_words=np.diff(words.offsets),
        word_chars=byte_histogram[:, _CHARACTER_STARTS].sum(axis=1),
        n_symbols=byte_histogram[:, list(SYMBOLS)].sum(axis=1),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
    )


def family_keys(texts: pa.Array) -> pa.Array:
    """Compute a MinHash key per text, shared by exact duplicates and most near-duplicates.

    Shingles start at whitespace. Texts too short to contain a shingle all get the same key.
    """
    content, offsets = flatten_bytes(texts)
    starts = np.flatnonzero(content <= max(WHITE_SPACE))
    rows = offsets_to_row_indices(np.searchsorted(starts, offsets))
    in_bounds = starts + PHRASE_BYTES <= offsets[rows + 1]
    padded = np.pad(content, (0, PHRASE_BYTES))
    shingles = np.lib.stride_tricks.sliding_window_view(padded, PHRASE_BYTES)[
        starts[in_bounds]
    ]
    keys = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        keys, rows[in_bounds], hash_ngrams(shingles.view("<u8")).view(np.int64)
    )
    return pa.array(keys)


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    parts = pc.split_pattern(texts, "\n")
    lines = _filter_words(
        parts, pc.not_equal(pc.ascii_trim_whitespace(parts.flatten()), "")
    )
    rows = offsets_to_row_indices(lines.offsets)
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(rows * len(line_ids) + line_ids).duplicated()
    return np.bincount(rows[is_duplicate], minlength=len(texts))


def _count_words_in_repeated_trigrams(words: Words) -> np.ndarray:
    """Count words covered by a trigram that occurs more than once in the same text."""
    rows = offsets_to_row_indices(words.offsets)
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    unigram_ids, _ = pd.factorize(rows[:-2] * len(word_ids) + word_ids[:-2])
    # A repeated trigram must start with a word that is itself repeated in the text.
    starts = np.flatnonzero(
        (np.bincount(unigram_ids)[unigram_ids] > 1) & (rows[:-2] == rows[2:])
    )
    ngram_ids = unigram_ids[starts]
    for step in (1, 2):
        ngram_ids, _ = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + step])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(rows[covered], minlength=len(words.offsets) - 1)


def _filter_words(parts: pa.ListArray, mask: pa.BooleanArray) -> Words:
    prefix_counts = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))
    return Words(parts.flatten().filter(mask), prefix_counts[parts.offsets.to_numpy()])
