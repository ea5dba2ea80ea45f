"""Byte-pair encoding (BPE) merges, applied using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and
each internal node stores the minimum of its children, so the root is the leftmost lowest-rank pair.
Each merge updates three leaves in logarithmic time. Merging stops when no mergeable pair remains.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from tripstrata.llm.arrays import lengths_to_offsets

REMOVED_TOKEN = -1

_NO_RANK = 1 << 30
# Batches are sized to fit the CPU cache, and are vectorised only if they contain enough words.
_MAX_BATCH_LEAVES = 1 << 15
_MIN_BATCH_SIZE = 16


class MergeTable:
    """The ranked BPE merge rules of a vocabulary."""

    def __init__(self, vocabulary: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        # Reserve one extra value so pairs containing ``REMOVED_TOKEN`` never collide with real keys.
        self._base = max(vocabulary.values()) + 2
        self._rank_of = {
            vocabulary[left] * self._base + vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._keys = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_RANK])
        self._results = np.array([vocabulary[left + right] for left, right in pairs])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as flat symbol ids and offsets, and return token ids and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[widths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            batch_size = max(_MAX_BATCH_LEAVES // width, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                mask = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[mask]
                rows = np.full(mask.shape, REMOVED_TOKEN)
                rows[mask] = symbols[positions]
                if len(rows) >= _MIN_BATCH_SIZE:
                    rows = self._merge_in_step(rows)
                else:
                    rows = np.array([self._merge_one(row) for row in rows.tolist()])
                symbols[positions] = rows[mask]
        keep_mask = symbols != REMOVED_TOKEN
        return (
            symbols[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_one(self, word: list[int]) -> list[int]:
        """Merge one word padded to a power-of-two length. Consumed symbols become ``REMOVED_TOKEN``."""
        width = len(word)
        symbols = [*word, REMOVED_TOKEN]
        next_pos = [*range(1, width + 1), width]
        prev_pos = [width, *range(width)]

        def encode_leaf(pos: int) -> int:
            pair_key = symbols[pos] * self._base + symbols[next_pos[pos]]
            return self._rank_of.get(pair_key, _NO_RANK) * width + pos

        tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._results[rank]), REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (min(prev_pos[left], left), left, right):
                node = width + changed
                tree[node] = encode_leaf(changed)
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols[:width]

    def _merge_in_step(self, words: np.ndarray) -> np.ndarray:
        """Vectorise ``_merge_one`` over words of equal width, merging one pair per word per pass."""
        num_words, width = words.shape
        # Symbols, links and tree nodes are stored in flat arrays with ``2 * width`` slots per word.
        symbols = np.hstack([words, np.full_like(words, REMOVED_TOKEN)]).ravel()
        next_pos = np.arange(len(symbols)) + 1
        prev_pos = np.arange(len(symbols)) - 1
        starts = np.arange(num_words) * 2 * width
        no_pair = _NO_RANK * width

        def encode_leaves(positions: np.ndarray) -> np.ndarray:
            pair_keys = symbols[positions] * self._base + symbols[next_pos[positions]]
            return self._ranks[self._keys.get_indexer(pair_keys)] * width + (
                positions & (width - 1)
            )

        trees = np.full((num_words, 2 * width), no_pair)
        tree = trees.ravel()
        valid_positions = np.flatnonzero(symbols != REMOVED_TOKEN)
        tree[valid_positions + width] = encode_leaves(valid_positions)
        for level in (width >> depth for depth in range(1, width.bit_length())):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(starts := starts[tree[starts + 1] < no_pair]):
            roots = tree[starts + 1]
            left = starts + (roots & (width - 1))
            right = next_pos[left]
            symbols[left], symbols[right] = self._results[roots // width], REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (np.maximum(prev_pos[left], starts), left, right):
                nodes = changed + width
                tree[nodes] = min_values = (
                    no_pair if changed is right else encode_leaves(changed)
                )
                for _ in range(width.bit_length() - 1):
                    min_values = np.minimum(min_values, tree[nodes ^ 1])
                    nodes = (nodes + starts) >> 1
                    tree[nodes] = min_values
        return symbols.reshape(num_words, -1)[:, :width]
