"""Test sequence packing against the tokenizers library and a naive best-fit decreasing packer."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm.packing import assemble_sequences, pack_documents, plan_slots
from tripstrata.llm.queries import load_tokenizer, packed_pieces, read_table


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_load is None:
            bin_loads.append(length)
        else:
            bin_loads[bin_loads.index(best_load)] += length
    return sorted(bin_loads)


def validate_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def reference_chunks(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    chunks = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 40)), k=300)
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 40)
        for n in range(run.count)
    ]
    assert validate_sequence_lengths(placements) == reference_best_fit(lengths, 40)


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**10) for length in range(1, 1025)}
    plan = plan_slots(histogram, 1024)
    assert (
        sum(run.count for run in plan) == sum(histogram.values()) and len(plan) < 10_000
    )
    with pytest.raises(ValueError):
        plan_slots({1025: 1}, 1024)


def test_chunking_and_packing_match_reference_on_sample_data(spark, sample_dir):
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(*chunk[:4], crc32(chunk[4])) for chunk in reference_chunks(docs, 1024)]
    packed_rows = rows(packed_pieces(spark, sample_dir))
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequence_lengths = validate_sequence_lengths(
        [(row[5], row[6], row[3]) for row in packed_rows]
    )
    assert sequence_lengths == reference_best_fit(
        [chunk[3] for chunk in expected], 1024
    )


def test_sequences_preserve_chunks_of_edge_case_rows(spark):
    at_capacity, over_capacity = " a" * 63, " a" * 64
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, at_capacity),
        *[(21, over_capacity)] * 3,
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, [(*row, None) for row in edge_cases])
    )
    packed_df = pack_documents(docs, load_tokenizer("byte_bpe_50k"), 64, end_id=2)
    chunks = rows(
        packed_df, "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )
    assert_same_rows([chunk[:5] for chunk in chunks], reference_chunks(edge_cases, 64))
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert (
        max(validate_sequence_lengths([(row[5], row[6], row[3]) for row in chunks]))
        == 64
    )
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for *_, ids, sequence_id, offset in chunks
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_documents(spark, []), load_tokenizer("byte_bpe_50k"), 64, 2
    ).isEmpty()
