"""Hamming-distance similarity join of 64-bit fingerprints, using anchor points as join keys.

Anchors are the codewords of a covering code: three blocks of the perfect [23, 12] Golay code, each
with covering radius 3, spanning 22, 21 and 21 bits. Every fingerprint has exactly one *home* anchor
within that radius in each block. A neighbour at distance ``d`` is within the covering radius plus
``d`` of the same anchor, so replicating fingerprints to anchors in that range co-locates all pairs.
See Afrati et al., "Fuzzy Joins Using MapReduce" (2012).
"""

from functools import cache, partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tripstrata.llm.arrays import to_list_array, lengths_to_offsets
from tripstrata.llm.tasks import make_arrow_udf
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.session import shuffle_partitions

# Golay code parameters: length, check bits, covering radius and generator polynomial.
CODEWORD_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# Bit offset and width of each fingerprint block.
BLOCKS = ((0, 22), (22, 21), (43, 21))

_NONE = -1


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, tile: int = 512
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits, once.

    Values are deduplicated first, which bounds the matches per value (2,080 at distance 2). To
    limit skew, a home anchor with more than ``tile`` values is salted into tiles of that size, and
    the probe side is replicated to each. The replication factor is about 60 at distance 2 and 350
    at distance 3.
    """
    spark = fingerprints.sparkSession
    # Fix the partition count, since adaptive query execution cannot anticipate the replication.
    distinct_df = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(shuffle_partitions(spark), xxhash64("fingerprint"))
    )

    def explode_anchors(distance: int, alias: str) -> DataFrame:
        anchors_udf = make_arrow_udf(
            spark, partial(anchors, distance=distance), "array<bigint>"
        )
        return distinct_df.select(
            col("fingerprint").alias(alias),
            posexplode(anchors_udf("fingerprint")).alias("stop", "anchor"),
        )

    build_df = explode_anchors(0, "resident").drop("stop")
    skewed_anchors = broadcast_if_small(
        build_df.groupBy("anchor")
        .agg(ceil(count("*") / tile).alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = coalesce("tiles", lit(1))
    build_df = build_df.join(skewed_anchors, "anchor", "left").select(
        "anchor", pmod(xxhash64("resident"), num_tiles).alias("tile"), "resident"
    )
    probe_df = (
        explode_anchors(max_distance, "visitor")
        .join(skewed_anchors, "anchor", "left")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .selectExpr("anchor", "tile", "visitor", "stop = 0 AS at_home")
    )
    return (
        probe_df.join(build_df.hint("shuffle_hash"), ["anchor", "tile"])
        .filter(f"bit_count(visitor ^ resident) <= {max_distance}")
        .filter("NOT at_home OR visitor < resident")
        .select("visitor", "resident")
    )


def anchors(fingerprints: pa.Array, distance: int) -> pa.ListArray:
    """Return each fingerprint's home anchor, followed by the other anchors it must probe.

    These are the anchors whose blocks exceed the covering radius by at most ``distance`` bits in
    total. Two neighbours would each probe the other's home anchor, so only the lower is probed.
    """
    values = fingerprints.to_numpy()
    blocks = [(values >> offset) & ((1 << width) - 1) for offset, width in BLOCKS]
    block_codewords = [
        [_codewords(block, excess) for excess in range(distance + 1)]
        for block in blocks
    ]
    candidates = []
    for excesses in product(range(distance + 1), repeat=len(BLOCKS)):
        if sum(excesses) <= distance:
            anchor = np.zeros((len(values), 1), np.int64)
            for codewords, excess in zip(block_codewords, excesses):
                # A missing codeword has all bits set, which keeps the anchor negative.
                packed = (
                    anchor[:, :, None] << (CODEWORD_BITS - CHECK_BITS)
                    | codewords[excess][:, None]
                )
                anchor = packed.reshape(len(values), -1)
            candidates.append(anchor)
    table = np.hstack(candidates)
    keep_mask = (table >= 0) & (table <= table[:, :1])
    return to_list_array(table[keep_mask], lengths_to_offsets(keep_mask.sum(axis=1)))


def _codewords(blocks: np.ndarray, excess: int) -> np.ndarray:
    """Return the indices of the codewords ``excess`` bits beyond each block's covering radius."""
    errors = _errors_by_syndrome(excess)[_syndromes(blocks)]
    return np.where(errors == _NONE, _NONE, (blocks[:, None] ^ errors) >> CHECK_BITS)


@cache
def _errors_by_syndrome(excess: int) -> np.ndarray:
    """Tabulate error patterns of weight ``COVERING_RADIUS + excess``, one row per syndrome.

    Lower weights are included when ``excess`` is 0.
    """
    weights = [COVERING_RADIUS + excess] if excess else range(COVERING_RADIUS + 1)
    bits = [1 << position for position in range(CODEWORD_BITS)]
    errors = np.array(
        [sum(subset) for weight in weights for subset in combinations(bits, weight)]
    )
    syndromes = _syndromes(errors)
    counts = np.bincount(syndromes, minlength=1 << CHECK_BITS)
    table = np.full((len(counts), counts.max()), _NONE)
    table[np.arange(counts.max()) < counts[:, None]] = errors[np.argsort(syndromes)]
    return table


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for position in reversed(range(CHECK_BITS, CODEWORD_BITS)):
        words = words ^ ((words >> position) & 1) * (
            GENERATOR_POLYNOMIAL << (position - CHECK_BITS)
        )
    return words
