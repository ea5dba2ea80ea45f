"""Best-fit packing of tokenised documents into training sequences, planned on a length histogram.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks of equal length are interchangeable, so best-fit-decreasing runs on the
histogram of chunk lengths, at a cost independent of corpus size. Each chunk is then assigned to a
planned slot by its length and its rank among chunks of that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
)

from tripstrata.llm.arrays import (
    split_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tripstrata.llm.bpe import SLICE_SIZE, TokenizerFile
from tripstrata.llm.numbering import add_row_numbers
from tripstrata.llm.tasks import doc_id_ddl, map_slices, sanitized_text
from tripstrata.operators.joins import helper_column
from tripstrata.session import create_local_df
from tripstrata.sources.scratch import materialize

ID_BYTES = 4


class SlotAllocation(NamedTuple):
    """Slots allocated to ``count`` chunks of equal length, starting at rank ``first_rank``.

    Each sequence from ``first_sequence`` onwards holds ``per_sequence`` adjacent chunks at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _OpenSequences(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Split documents with ``chunk_documents``, add ``ids_crc32``, and pack with ``assign_chunks``.

    Texts are tokenised once. Token ids are re-read and shuffled only if the caller selects them or
    if they are needed to break ties between documents with the same ``doc_id``.
    """
    chunks = chunk_documents(docs, tokenizer, capacity, end_id).withColumn(
        "ids_crc32", crc32("ids")
    )
    return assign_chunks(materialize(chunks), capacity)


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than ``capacity``.
    A null or empty text yields just ``end_id``. Duplicate rows are treated as separate documents.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    chunk_fn = partial(
        _tokenise_and_chunk,
        tokenizer=broadcast_tokenizer,
        capacity=capacity,
        end_id=end_id,
    )
    schema = f"{doc_id_ddl(docs)}, piece int, start bigint, length bigint, ids binary"
    return map_slices(
        docs.select("doc_id", sanitized_text()), chunk_fn, schema, SLICE_SIZE
    )


def assign_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both zero-based and gap-free.

    Chunks of equal ``length`` are assigned slots in ``doc_id``, ``piece`` order. The input is
    scanned several times, so it should be materialised.
    """
    histogram = dict(sorted(chunks.groupBy("length").count().collect()))
    rank_offsets = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    # Rows sort by length first, so a chunk's rank is its row number minus the count of shorter chunks.
    allocations = [
        (
            alloc._replace(
                first_rank=rank_offsets[alloc.length] + alloc.first_rank
            )._asdict(),
        )
        for alloc in plan_slots(histogram, capacity)
    ]
    row_number_col = helper_column("number")
    alloc_col = helper_column("run")
    fields = ", ".join(f"{name}: bigint" for name in SlotAllocation._fields)
    plan = create_local_df(
        chunks.sparkSession, allocations, f"{alloc_col} struct<{fields}>"
    )
    numbered, _ = add_row_numbers(chunks, ["length", "doc_id", "piece"], row_number_col)

    slot_index = f"({row_number_col} - {alloc_col}.first_rank)"
    join_condition = expr(
        f"length = {alloc_col}.length AND {slot_index} BETWEEN 0 AND {alloc_col}.count - 1"
    )
    slot_columns = {
        "sequence_id": expr(
            f"{alloc_col}.first_sequence + {slot_index} div {alloc_col}.per_sequence"
        ),
        "offset": expr(
            f"{alloc_col}.offset + {slot_index} % {alloc_col}.per_sequence * length"
        ),
    }
    return (
        numbered.join(broadcast(plan), join_condition)
        .withColumns(slot_columns)
        .drop(row_number_col, alloc_col)
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, and list the chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit-decreasing bin packing on a histogram of chunk lengths.

    Each length splits at most one range of sequences, so the capacity bounds the size of the plan.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold from 1 to {capacity} ids")
    plan: list[SlotAllocation] = []
    open_sequences = [
        _OpenSequences(room=capacity, first=0, count=sum(histogram.values()))
    ]
    for length, total in sorted(histogram.items(), reverse=True):
        assigned = 0
        while assigned < total:
            free_space, first, count = open_sequences.pop(
                bisect_left(open_sequences, (length,))
            )
            # The best-fit sequence remains the best fit for as long as it can hold another chunk.
            per_sequence = min(free_space // length, total - assigned)
            num_used = min(count, (total - assigned) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    assigned,
                    num_used * per_sequence,
                    first,
                    per_sequence,
                    capacity - free_space,
                )
            )
            assigned += num_used * per_sequence
            insort(
                open_sequences,
                _OpenSequences(free_space - per_sequence * length, first, num_used),
            )
            if num_used < count:
                insort(
                    open_sequences,
                    _OpenSequences(free_space, first + num_used, count - num_used),
                )
    return plan


def _tokenise_and_chunk(
    doc_ids: pa.Array, texts: pa.Array, tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[list]:
    encoded = tokenizer.value.codec.encode(texts)
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.flatten().to_numpy(), doc_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    first_chunk_indices = lengths_to_offsets(-(-doc_lengths // capacity))
    rows = offsets_to_row_indices(first_chunk_indices)
    chunk_indices = np.arange(len(rows)) - first_chunk_indices[rows]
    lengths = np.where(
        chunk_indices == 0, (doc_lengths[rows] - 1) % capacity + 1, capacity
    )
    offsets = lengths_to_offsets(lengths)
    starts = offsets[:-1] - offsets[first_chunk_indices[rows]]
    chunk_bytes = split_bytes(ids, offsets * ID_BYTES, pa.binary())
    yield [doc_ids.take(rows), chunk_indices, starts, lengths, chunk_bytes]
