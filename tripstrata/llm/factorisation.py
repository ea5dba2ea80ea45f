"""A factorisation machine for binary classification, trained on Spark by parameter averaging.

Each feature has a weight and a latent vector, and pairwise interactions are dot products of those
vectors (Rendle, "Factorization Machines", 2010). The sum over all pairs is half the difference
between the squared sum and the sum of squares, which takes time linear in the number of features.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from tripstrata.llm.arrays import (
    split_bytes,
    flatten_bytes,
    offsets_to_row_indices,
    segment_sums,
)
from tripstrata.llm.tasks import map_groups

_PACKED_FEATURE_DTYPE = np.dtype([("index", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    In each of the ``rounds``, every shard of about ``shard_rows`` examples takes ``steps`` AdaGrad
    steps from the shared model, and the resulting parameters are averaged.
    """

    features: int = 1 << 16
    rank: int = 4
    rounds: int = 3
    steps: int = 100
    batch_rows: int = 64
    shard_rows: int = 4096
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


class Features(NamedTuple):
    """Sparse feature rows in CSR format: feature indices, values and row offsets."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, rows: pa.Array) -> "Features":
        """Deserialise rows produced by ``pack``."""
        data, offsets = flatten_bytes(rows)
        pairs = data.view(_PACKED_FEATURE_DTYPE)
        return cls(
            pairs["index"], pairs["value"], offsets // _PACKED_FEATURE_DTYPE.itemsize
        )

    def pack(self) -> pa.Array:
        """Serialise each row to binary, which Spark transfers much faster than a list of pairs."""
        pairs = np.rec.fromarrays([self.index, self.value], dtype=_PACKED_FEATURE_DTYPE)
        return split_bytes(
            pairs.tobytes(), self.offsets * _PACKED_FEATURE_DTYPE.itemsize, pa.binary()
        )


def fit_factorisation_machine(
    examples: DataFrame, training: TrainingConfig
) -> np.ndarray:
    """Fit parameters to a bounded table of packed ``features``, ``label`` (0 or 1) and ``draw``.

    ``draw`` is a hash used to shard and sort the examples, so the result does not depend on input
    partitioning. The first row of the result holds the linear weights and the rest hold the latent
    factors. Returns all zeros if there are no examples.
    """
    shape = (1 + training.rank, training.features)
    num_shards = math.ceil(examples.count() / training.shard_rows)
    if not num_shards:
        return np.zeros(shape)
    sharded_df = examples.withColumn("shard", pmod("draw", num_shards))
    parameters = np.random.default_rng(training.seed).normal(0, 0.01, shape)
    for round_number in range(training.rounds):
        initial_params = examples.sparkSession.sparkContext.broadcast(parameters)
        train_fn = partial(
            _train_shard,
            start=initial_params,
            training=training,
            round_number=round_number,
        )
        results = map_groups(
            sharded_df, ["shard"], train_fn, "shard bigint, parameters binary"
        ).collect()
        parameters = np.mean(
            [np.frombuffer(row[1]).reshape(shape) for row in sorted(results)], 0
        )
        initial_params.unpersist()
    return parameters


def predict_probabilities(parameters: np.ndarray, rows: Features) -> np.ndarray:
    """Return the positive-class probability of each row."""
    return _forward(parameters, rows)[0]


def _forward(
    parameters: np.ndarray, rows: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probabilities, per-feature terms (parameters times value) and their row sums."""
    terms = parameters.take(rows.index, axis=1) * rows.value
    sums = np.stack([segment_sums(term, rows.offsets) for term in terms])
    sum_of_squares = segment_sums((terms[1:] ** 2).sum(axis=0), rows.offsets)
    log_odds = sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
    return (1 + np.tanh(log_odds / 2)) / 2, terms, sums


def _train_shard(
    shard: pa.Table, start: Broadcast, training: TrainingConfig, round_number: int
) -> list:
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    examples = shard["features"].combine_chunks()
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng([training.seed, round_number])
    parameters = start.value.copy()
    # A positive initial accumulator stops a rare feature taking a full step on its first update.
    accumulator = np.full(parameters.shape, 1e-3)
    for _ in range(training.steps):
        batch_indices = rng.integers(len(labels), size=training.batch_rows)
        batch = Features.unpack(examples.take(batch_indices))
        predicted, terms, sums = _forward(parameters, batch)
        rows = offsets_to_row_indices(batch.offsets)
        term_grads = sums[:, rows] - terms
        term_grads[0] = 1
        term_grads *= (
            (predicted - labels[batch_indices])[rows]
            * batch.value
            / training.batch_rows
        )
        active, inverse = np.unique(batch.index, return_inverse=True)
        gradient = np.stack([np.bincount(inverse, grad) for grad in term_grads])
        gradient += training.penalty * parameters[:, active]
        accumulator[:, active] += gradient**2
        parameters[:, active] -= (
            training.learning_rate * gradient / np.sqrt(accumulator[:, active])
        )
    return [shard["shard"][:1], [parameters.tobytes()]]
