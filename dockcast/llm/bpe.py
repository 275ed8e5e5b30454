"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the corresponding decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*, meaning that the
pair's text on its own encodes to exactly those two tokens. Dropping the last token from a word's encoding therefore
gives the encoding of a shorter prefix. An automaton lists the tokens that are suffixes of each prefix, and exactly one
of them is compatible with the last token of the prefix before it. Backtracking through these last tokens yields the
token ids in time linear in the word length.

The ``tokenizers`` library is used only for normalisation and pre-tokenization, so that its Unicode tables apply.
"""

import array
import itertools
import json
import math
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from dockcast.llm.batches import (
    as_text,
    map_text_slices,
    broadcast_cached,
    slice_by_size,
)
from dockcast.llm.columns import unique_column_name

MEMO_ENTRIES = 650_000
# Words are deduplicated within each batch of this size, so each distinct word is looked up only once.
BATCH_BYTES = 2 * 2**20
# A byte-level vocabulary never represents a byte as a space, so a space is safe to use as the end-of-word marker.
_WORD_END = " "
_NO_TOKEN = -1
# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Normalisers whose output is unaffected by splitting the text before an ASCII character, except within whitespace runs.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenization pattern for vocabularies with an end-of-word suffix. It drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Possible leading bytes of a whitespace character in UTF-8.
_ASCII_SPACES = b"\t\n\v\f\r "
_OTHER_SPACE_STARTS = b"\xc2\xe1\xe2\xe3"


def encode_texts(
    docs_df: DataFrame, tokenizer: "BpeTokenizer", with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids``, the encoding of each row's full ``text``. Null and empty texts produce an empty list.

    ``with_decoded`` also adds the ``decoded`` column of ``decode_ids`` in the same UDF call. No shuffle is needed,
    and rows are processed independently, regardless of their ids or any duplicates.
    """
    get_tokenizer = broadcast_cached(docs_df.sparkSession, tokenizer)
    if not with_decoded:
        token_ids = map_text_slices(
            lambda texts: get_tokenizer().encode(texts), "array<int>", BATCH_BYTES
        )
        return docs_df.withColumn("token_ids", token_ids)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = get_tokenizer().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_tokenizer().decode(ids)], ["token_ids", "decoded"]
        )

    temp_col = unique_column_name(docs_df, "round_trip")
    schema = "struct<token_ids: array<int>, decoded: string>"
    encoded_df = docs_df.withColumn(
        temp_col, map_text_slices(encode_and_decode, schema, BATCH_BYTES)
    )
    return encoded_df.withColumns(
        {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    ).drop(temp_col)


def decode_ids(encoded_df: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            ):
                yield tokenizer.decode(ids[row_slice])

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batches, "string")("token_ids")
    )


class _BoundedCache(dict):
    """A bounded cache that evicts its newest half when full, since frequent keys tend to appear early."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            for _ in range(MEMO_ENTRIES // 2):
                self.popitem()
        value = self[key] = self.compute(key)
        return value


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton that reports the tokens ending at each position of a word.

    A state represents the longest suffix of the input so far that is a prefix of some token. It is a tuple of its
    transitions, keyed by symbol, and its matches, longest first. A match holds a token id, the token's length, and a
    cache of whether it may follow each other token. Everything is computed lazily, and ``size`` counts the transitions
    and compatibility checks computed so far.
    """

    def __init__(self, tokens: dict[str, int], may_follow: Callable[[int, int], bool]):
        self.tokens = tokens
        self.may_follow = may_follow
        self.size = 0
        self._beginnings = {
            token[:end] for token in tokens for end in range(len(token) + 1)
        }
        self._states, self._matches = _BoundedCache(self._state), _BoundedCache(
            self._match
        )
        self.start = self._states[""]

    def _state(self, text: str) -> tuple[dict, tuple]:
        matches = tuple(
            self._matches[text[start:]]
            for start in range(len(text))
            if text[start:] in self.tokens
        )
        return _BoundedCache(partial(self._move, text)), matches

    def _move(self, text: str, symbol: str) -> tuple[dict, tuple]:
        self.size += 1
        text += symbol
        while text not in self._beginnings:
            text = text[1:]
        return self._states[text]

    def _match(self, token: str) -> tuple[int, int, dict]:
        return (
            self.tokens[token],
            len(token),
            _BoundedCache(partial(self._test_pair, self.tokens[token])),
        )

    def _test_pair(self, token_id: int, previous_id: int) -> bool:
        self.size += 1
        return previous_id == _NO_TOKEN or self.may_follow(previous_id, token_id)


class PrefixEncoder:
    """Encode single words, given the base symbol ids and the ``(left, right, merged)`` merges in rank order.

    The dynamic programming table of the previous word is reused, so for sorted input each common prefix is
    computed only once.
    """

    def __init__(
        self, symbol_to_id: dict[str, int], merges: list[tuple[int, int, int]]
    ):
        id_to_token = {token_id: symbol for symbol, token_id in symbol_to_id.items()}
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.origins = dict.fromkeys(id_to_token, (-1, _NO_TOKEN, _NO_TOKEN))
        forward_refs = set()
        for rank, (left, right, merged) in enumerate(merges):
            forward_refs.update(
                token_id for token_id in (left, right) if token_id not in id_to_token
            )
            # A merge is unreachable if an earlier merge crosses the boundary between its two tokens.
            if (
                left in id_to_token
                and right in id_to_token
                and self.are_compatible(left, right)
            ):
                id_to_token[merged] = id_to_token[left] + id_to_token[right]
                self.origins[merged] = (rank, left, right)
                self.rank_of_pair[left, right] = rank
        if not forward_refs.isdisjoint(id_to_token):
            raise ValueError(
                "A merge uses a token that only a later merge makes, which training never leads to"
            )
        self.lengths = {token_id: len(token) for token_id, token in id_to_token.items()}
        self._start_afresh({token: token_id for token_id, token in id_to_token.items()})

    def encode(self, word: str) -> list[int]:
        if self.automaton.size > MEMO_ENTRIES:
            self._start_afresh(self.automaton.tokens)
        states = self._states
        last_tokens = self._last_tokens
        common_prefix, self._previous_word = self._previous_word, word
        while not word.startswith(common_prefix):
            common_prefix = common_prefix[: len(common_prefix) * 3 // 4]
        del states[len(common_prefix) + 1 :], last_tokens[len(common_prefix) + 1 :]
        transitions, _ = states[-1]
        for symbol in word[len(common_prefix) :]:
            transitions, matches = state = transitions[symbol]
            states.append(state)
            for token_id, length, may_follow in matches:
                if may_follow[last_tokens[-length]]:
                    last_tokens.append(token_id)
                    break
        ids, end = [], len(word)
        while end:
            ids.append(last_tokens[end])
            end -= self.lengths[last_tokens[end]]
        return ids[::-1]

    def are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between the two tokens.

        Undoes their merges in reverse order, checking at each step whether the pair at the boundary would have been
        merged before the merge just undone. Among merges of equal rank, the leftmost is applied first.
        """
        rank_limit = math.inf
        while self.rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _start_afresh(self, tokens: dict[str, int]) -> None:
        self.automaton = AhoCorasickAutomaton(tokens, self.are_compatible)
        self._previous_word, self._states, self._last_tokens = (
            "",
            [self.automaton.start],
            [_NO_TOKEN],
        )


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from the ``tokenizers`` JSON format, with an optional end-of-word suffix.

    Matches that library's ``encode(text, add_special_tokens=False)`` and ``decode(ids, skip_special_tokens=False)``,
    without truncation or padding. Raises ``ValueError`` for settings that it cannot reproduce exactly.
    """

    def __init__(self, tokenizer_json: str):
        hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        settings = json.loads(hf_tokenizer.to_str())
        self.drops_spaces = _validate_tokenizer_settings(settings)
        self.normalizer = hf_tokenizer.normalizer
        self.pre_tokenizer = hf_tokenizer.pre_tokenizer
        self.lowers_case = (
            self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        )
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self.added_ids = {
            content.encode(): _pack_token_ids([token_id])
            for content, token_id in added_tokens.items()
        }
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self.added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        vocabulary = settings["model"]["vocab"]
        suffix = settings["model"]["end_of_word_suffix"] or ""
        self.word_end = _WORD_END if suffix else ""
        symbol_to_id = {symbol: vocabulary[symbol] for symbol in _build_byte_decoder()}
        symbol_to_id |= {
            symbol + self.word_end: vocabulary[symbol + suffix]
            for symbol in symbol_to_id
        }
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in settings["model"]["merges"]
        ]
        self.encoder = PrefixEncoder(symbol_to_id, merges)

        self.decodes_bytes = settings["decoder"] is not None
        self.token_bytes = _build_token_bytes_table(
            vocabulary | added_tokens, self.decodes_bytes
        )
        self._run_ids = _BoundedCache(self._encode_run)

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "BpeTokenizer":
        """Load a local tokenizer file. Relative names resolve against ``directory`` (default ``$TOKENIZER_DIR``)."""
        with open(
            os.path.join(directory or os.environ.get("TOKENIZER_DIR", ""), name),
            encoding="utf-8",
        ) as file:
            return cls(file.read())

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Encode UTF-8 texts to lists of token ids. Texts are split into short runs of whole words, cached by run."""
        runs = self._cut(texts)
        dict_runs = runs.values.dictionary_encode()
        order = pc.sort_indices(dict_runs.dictionary).cast(pa.int32())
        packed = list(
            map(
                self._run_ids.__getitem__,
                dict_runs.dictionary.take(order).to_numpy(zero_copy_only=False),
            )
        )
        offsets = np.cumsum([0, *map(len, packed)]) // np.dtype(np.int32).itemsize
        distinct_run_ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        ids = distinct_run_ids.take(pc.inverse_permutation(order)).take(
            dict_runs.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(runs.offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to text. Without a byte-level decoder, tokens are joined verbatim with spaces."""
        flat_ids = pc.list_flatten(ids).fill_null(_NO_TOKEN).to_numpy()
        tokens = self.token_bytes.take(
            pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.token_bytes))
            )
        )
        offsets = np.cumsum(np.append(0, pc.list_value_length(ids).fill_null(0)))
        if tokens.null_count:
            offsets = np.cumsum(np.append(0, tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if self.decodes_bytes:
            return pa.array(
                map(as_text, pc.binary_join(token_lists, b"").to_pylist()), pa.string()
            )
        return pc.binary_join(token_lists, b" ").view(pa.string())

    def _cut(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text into runs of whole words. Each added token forms its own run."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_start = _find_safe_word_boundaries(content)
        added_token_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets)
            for match in self.added_pattern.finditer(text)
        ]
        for start, end in added_token_spans:
            is_start[start:end] = False
        # Don't split whitespace at the end of a text or before an added token, since no word follows it.
        boundaries = np.array([*text_offsets, *itertools.chain(*added_token_spans)])
        is_start[boundaries - 1] = False
        is_start[boundaries] = True
        run_offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(run_offsets), pa.py_buffer(content)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(run_offsets, text_offsets), runs
        )

    def _encode_run(self, run: bytes) -> bytes:
        if run in self.added_ids:
            return self.added_ids[run]
        if self.drops_spaces and (letters := run.lstrip()).isalpha():
            # Fast path: ASCII letters form a single word, and lowercasing is the only normalisation that affects them.
            word = letters.lower() if self.lowers_case else letters
            return _pack_token_ids(self.encoder.encode(word.decode() + self.word_end))
        text = (
            as_text(run)
            if self.normalizer is None
            else self.normalizer.normalize_str(as_text(run))
        )
        words = self.pre_tokenizer.pre_tokenize_str(text)
        return _pack_token_ids(
            [
                token
                for word, _ in words
                for token in self.encoder.encode(word + self.word_end)
            ]
        )


def _find_safe_word_boundaries(content: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the text can be split without changing its pre-tokenization.

    It is safe to split before the last character of a whitespace run, and before an ASCII digit or punctuation mark
    that follows an ASCII letter. The mask has one extra entry for the end of the content.
    """

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    letters = string.ascii_letters.encode()
    digits_and_punctuation = (string.digits + string.punctuation).encode()
    is_start = np.zeros(len(content) + 1, bool)
    is_start[:-2] = (
        byte_mask(_ASCII_SPACES)[:-1]
        & ~byte_mask(_ASCII_SPACES + _OTHER_SPACE_STARTS)[1:]
    )
    is_start[1:-1] |= byte_mask(letters)[:-1] & byte_mask(digits_and_punctuation)[1:]
    return is_start


def _pack_token_ids(ids: list[int]) -> bytes:
    return array.array("i", ids).tobytes()


def _build_byte_decoder() -> dict[str, int]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }


def _build_token_bytes_table(
    token_to_id: dict[str, int], as_raw_bytes: bool
) -> pa.Array:
    """Build a lookup array from token id to decoded bytes, with null for unused ids."""
    byte_decoder = _build_byte_decoder()
    decoded = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        is_raw = as_raw_bytes and all(symbol in byte_decoder for symbol in token)
        decoded[token_id] = (
            bytes(map(byte_decoder.get, token)) if is_raw else token.encode()
        )
    return pa.array(decoded, pa.binary())


def _validate_tokenizer_settings(settings: dict) -> bool:
    """Raise ``ValueError`` for unsupported settings, and return whether the tokenizer drops whitespace."""
    model = settings["model"]
    normalizer = settings["normalizer"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_splits = [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "normalizer": all(step in _LOCAL_NORMALIZERS for step in normalizers),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits == ([] if byte_level["use_regex"] else word_splits),
        "decoder": settings["decoder"] is None
        or settings["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            re.search(r"\s", token["content"]) or token[option]
            for token in settings["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"Unsupported tokenizer settings in: {', '.join(unsupported)}")
    return bool(splits)
