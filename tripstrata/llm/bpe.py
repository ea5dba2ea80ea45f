"""Byte-pair encoding (BPE) and decoding of texts, configured by a ``tokenizer.json`` file.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
Each task splits its texts into chunks at guaranteed word boundaries and applies merges once per
distinct word. The library only normalises and pre-tokenizes chunks that are not simple words.
"""

import json
import re
import string
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tripstrata.llm.arrays import (
    split_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from tripstrata.llm.merges import REMOVED_TOKEN, MergeTable
from tripstrata.llm.tasks import doc_id_ddl, map_slices, sanitized_text
from tripstrata.llm.words import WHITE_SPACE

# Larger slices contain a higher proportion of duplicate words.
SLICE_SIZE = 4 << 20
# Size limit of each worker's cache of encoded chunks. The cache is cleared when it is exceeded.
REMEMBERED_BYTES = 32 << 20

# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}
# Simple words contain only Latin-1 letters, which are stable across Unicode versions.
_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_SIMPLE_WORD_PATTERN = f"^ ?[A-Za-z{_ACCENTED}]+$"
# Lookup table of whether a text ends in such a letter, indexed by its last two bytes.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_LETTER[tuple(zip(*map(str.encode, _ACCENTED)))] = True
_PUNCTUATION_BYTES = b'!"#$%&()*+,-./:;=?'
# UTF-8 lead bytes of non-ASCII whitespace.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_VALIDATION_TEXT = (
    "It's  naïve,\tÉlan. \n\nWe'll pay $1,024.50!\nΣΑΣ e\u0301 \u00a0 日本語 (ok)?  "
)
_EMPTY_CACHE = (pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))


class BytePairCodec:
    """A byte-level BPE tokenizer for Arrow arrays of texts and token ids, built from its JSON.

    The constructor validates it against the ``tokenizers`` library and raises ``ValueError`` if
    the file uses unsupported pre-tokenization or decoding.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        reference = Tokenizer.from_str(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if model["type"] != "BPE" or any(
            token[flag] for token in added_tokens for flag in flags
        ):
            raise ValueError(
                "Only BPE tokenizers with plain added tokens are supported"
            )

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._merges = MergeTable(vocab, pairs)
        self._inner_ids = np.array(
            [vocab.get(char, REMOVED_TOKEN) for char in alphabet]
        )
        self._final_ids = np.array(
            [vocab.get(char + suffix, REMOVED_TOKEN) for char in alphabet]
        )

        self._normalizer = reference.normalizer
        self._splitter = reference.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        sample = b"".join(self._library_words(" A"))
        self._lowers = sample.endswith(b"a")
        self._drops_spaces = not sample.startswith(b" ")

        self._joins_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            [
                self._spelling(id_to_token.get(token_id))
                for token_id in range(max(id_to_token) + 2)
            ]
        )
        self._remembered = _EMPTY_CACHE
        self._try_against(reference)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. An added token found in a text maps to its own id."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._word_ends(data, offsets)
        chunks = split_bytes(data, boundaries).dictionary_encode()
        ids = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        return _concat_lists(ids, np.searchsorted(boundaries, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        unk_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unk_id, flat_ids.clip(max=unk_id))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = b"" if self._joins_bytes else b" "
        joined = pc.binary_join(to_list_array(tokens.drop_null(), offsets), separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _word_ends(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed word boundaries. Not every boundary is found."""
        added_lead_bytes = bytes(token.encode()[0] for token in self._added)
        starts_word = ~_byte_mask(
            WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES + added_lead_bytes
        )
        in_added_token = _byte_mask("".join(self._added).encode())
        is_space, is_punct = (
            _byte_mask(chars) & ~in_added_token
            for chars in (WHITE_SPACE, _PUNCTUATION_BYTES)
        )

        candidates = np.flatnonzero(data[:-1] <= max(_PUNCTUATION_BYTES))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        space_pos = candidates[
            is_space[data[candidates]]
            & starts_word[data[candidates + 1]]
            & ~is_boundary[candidates + 1]
        ]
        punct_pos = candidates[is_punct[data[candidates]]]
        is_boundary[space_pos] = True
        is_boundary[space_pos[data[space_pos] != ord(" ")] + 1] = True
        is_boundary[
            punct_pos[_ENDS_LETTER[data[punct_pos - 2], data[punct_pos - 1]]]
        ] = True
        return np.flatnonzero(is_boundary)

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        cached_chunks, ids = self._remembered
        # Looking up the cached chunks in this small batch is faster than the reverse.
        matches = pc.index_in(cached_chunks, chunks).fill_null(len(chunks)).to_numpy()
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[matches] = np.arange(len(cached_chunks))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(cached_chunks) + np.arange(len(misses))
        cached_chunks = pa.concat_arrays([cached_chunks, chunks.take(misses)])
        ids = pa.concat_arrays([ids, self._encode_chunks(chunks.take(misses))])
        fits_in_cache = cached_chunks.nbytes + ids.nbytes <= REMEMBERED_BYTES
        self._remembered = (cached_chunks, ids) if fits_in_cache else _EMPTY_CACHE
        return ids.take(cache_indices[:-1])

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_simple)
        words = pc.utf8_lower(words) if self._lowers else words
        words = pc.ascii_ltrim(words, " ") if self._drops_spaces else words
        mixed_ids = self._encode_mixed(chunks.filter(~is_simple).to_pylist())
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), len(words) + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays([self._encode_words(words), mixed_ids]).take(indices)

    def _encode_mixed(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks that may be empty or contain multiple words or added tokens."""
        # Added tokens are strings and words are bytes, so they can share a dict without colliding.
        part_to_index: dict[str | bytes, int] = {
            token: n for n, token in enumerate(self._added)
        }
        indices, offsets = [], [0]
        for chunk in chunks:
            for i, text in enumerate(self._added_pattern.split(chunk)):
                parts = [text] if i % 2 else self._library_words(text)
                indices.extend(
                    part_to_index.setdefault(part, len(part_to_index)) for part in parts
                )
            offsets.append(len(indices))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        word_ids = self._encode_words(
            pa.array(list(part_to_index)[len(added_ids) :], pa.binary())
        )
        ids = pa.concat_arrays([added_ids, word_ids]).take(np.array(indices, np.int64))
        return _concat_lists(ids, np.array(offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        in_vocab = symbols != REMOVED_TOKEN
        ids = to_list_array(
            *self._merges.apply(
                symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets]
            )
        )
        return ids.take(dict_encoded.indices)

    def _library_words(self, text: str) -> list[bytes]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            _token_to_bytes(word) for word, _ in self._splitter.pre_tokenize_str(text)
        ]

    def _spelling(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        return _token_to_bytes(token) if self._joins_bytes else token.encode()

    def _try_against(self, reference: Tokenizer) -> None:
        reference.no_truncation()
        reference.no_padding()
        text = _VALIDATION_TEXT + " and ".join(self._added)
        expected_ids = reference.encode(text, add_special_tokens=False).ids
        ids = self.encode(pa.array([text]))
        expected_text = reference.decode(expected_ids, skip_special_tokens=False)
        if ids.to_pylist() != [expected_ids] or self.decode(ids).to_pylist() != [
            expected_text
        ]:
            raise ValueError(
                "The tokenizer splits or decodes text in a way that is not supported"
            )


class TokenizerFile:
    """The contents of a ``tokenizer.json``. Lookup tables are built lazily, where they are used."""

    def __init__(self, path: str):
        self._source = Path(path).read_text("utf-8")

    @cached_property
    def codec(self) -> BytePairCodec:
        """The codec, cached on each worker and reused across the tasks of a job."""
        return BytePairCodec(self._source)


def encode_documents(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text`` (empty if null)."""
    encode_fn = partial(
        _encode, tokenizer=docs.sparkSession.sparkContext.broadcast(tokenizer)
    )
    schema = f"{doc_id_ddl(docs)}, ids array<int>"
    return map_slices(
        docs.select("doc_id", sanitized_text()), encode_fn, schema, SLICE_SIZE
    )


def decode_documents(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including added tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null decodes to an empty string.
    """
    decode_fn = partial(
        _decode, tokenizer=encoded.sparkSession.sparkContext.broadcast(tokenizer)
    )
    schema = f"{doc_id_ddl(encoded)}, ids array<int>, text string"
    ids = col("ids").cast("array<int>")
    return map_slices(encoded.select("doc_id", ids), decode_fn, schema, size=1 << 19)


def _encode(doc_ids: pa.Array, texts: pa.Array, tokenizer: Broadcast) -> Iterator[list]:
    yield [doc_ids, tokenizer.value.codec.encode(texts)]


def _decode(
    doc_ids: pa.Array, ids: pa.ListArray, tokenizer: Broadcast
) -> Iterator[list]:
    yield [doc_ids, ids, tokenizer.value.codec.decode(ids)]


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to bytes, using UTF-8 for added tokens outside that alphabet."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()
