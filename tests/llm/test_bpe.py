"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tripstrata.llm import bpe
from tripstrata.llm.arrays import lengths_to_offsets
from tripstrata.llm.bpe import (
    BytePairCodec,
    TokenizerFile,
    decode_documents,
    encode_documents,
)
from tripstrata.llm.merges import MergeTable
from tripstrata.llm.queries import read_table, token_round_trip

TOKENIZERS = ["word_bpe_49k", "byte_bpe_50k"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 \u3000.,!?:-'<|>$1é\u0301×ßÿΣİ日🙂\0",
    *(
        "  ",
        "the",
        "The",
        "'s",
        "'LL",
        "aaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@cache
def both(name: str) -> tuple[BytePairCodec, Tokenizer]:
    return TokenizerFile(tokenizer_path(name)).codec, Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_round_trips(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[tuple[list[int], str]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (encoding.ids, tokenizer.decode(encoding.ids, skip_special_tokens=False))
        for encoding in encodings
    ]


@pytest.mark.parametrize("count", [3, 500])
def test_merges_leftmost_lowest_rank_pair_first(count):
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "b"),
        ("a", "b"),
        ("ba", "ba"),
        ("aa", "aa"),
    ]
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", *map("".join, merges)])
    }

    def reference_encode(word: list[str]) -> list[int]:
        while candidates := [
            (merges.index(p), pos)
            for pos, p in enumerate(zip(word, word[1:]))
            if p in merges
        ]:
            _, pos = min(candidates)
            word = [*word[:pos], word[pos] + word[pos + 1], *word[pos + 2 :]]
        return [vocabulary[token] for token in word]

    rng = random.Random(count)
    words = [rng.choices("aabbc", k=rng.randint(0, 33)) for _ in range(count)]
    symbols = np.array([vocabulary[letter] for word in words for letter in word])
    ids, offsets = MergeTable(vocabulary, merges).apply(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, words)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_codec_matches_reference_on_arbitrary_text(name, texts):
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert list(
        zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    ) == reference_round_trips(reference, texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_full_cache_does_not_affect_encoding(name, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 30_000)
    codec, reference = both(name)
    rng = random.Random(0)
    for _ in range(20):
        texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(100)]
        expected = [ids for ids, _ in reference_round_trips(reference, texts)]
        assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8():
    codec, reference = both("byte_bpe_50k")
    partial_char_ids = reference.encode("🙂").ids[:1]
    ids = pa.array(
        [None, [64, None, -1, 10**6, 65], partial_char_ids], pa.list_(pa.int32())
    )
    assert codec.decode(ids).to_pylist() == [
        "",
        "ab",
        reference.decode(partial_char_ids),
    ]


def test_rejects_unsupported_pre_tokenizer():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k")).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec(json.dumps(config))


def test_byte_level_bpe_round_trips_edge_case_rows(spark):
    tokenizer_file = TokenizerFile(tokenizer_path("byte_bpe_50k"))
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, [(*row, None) for row in edge_cases])
    )
    decoded = decode_documents(
        with_conflicting_columns(encode_documents(docs, tokenizer_file)), tokenizer_file
    )
    assert_same_rows(
        rows(decoded, "doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in edge_cases],
    )
    assert decode_documents(
        encode_documents(make_documents(spark, []), tokenizer_file), tokenizer_file
    ).isEmpty()


def test_round_trip_matches_reference_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )
        for doc_id, (ids, text) in zip(
            doc_ids, reference_round_trips(both("word_bpe_49k")[1], texts)
        )
    ]
    assert_same_rows(token_round_trip(spark, sample_dir), expected)
