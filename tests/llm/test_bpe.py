import hashlib
import itertools
import json
import os
import random
import sys
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from dockcast.llm import bpe, queries
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows

TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        " ",
        " ",
        "\x00",
        "'s",
        "'LL",
        "'",
        "!",
        "...",
        "7",
        "²",
    ),
    *(
        "a",
        "The",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "é",
        "̸",
        "=",
        "J̌",
        "日本語",
        "🙂",
        "</w>",
        "<|endoftext|>",
        "<|",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    """Return our tokenizer and the Hugging Face reference tokenizer, loaded from the same file."""
    return bpe.BpeTokenizer.from_file(request.param), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


def read_tokenizer_file(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def reference_bpe_merge(word: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    parts = list(word)
    while candidates := [
        (ranks[bigram], pos)
        for pos, bigram in enumerate(itertools.pairwise(parts))
        if bigram in ranks
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(40))
def test_prefix_encoder_matches_greedy_bpe_or_rejects_out_of_order_merges(seed):
    rng, tokens, ranks = random.Random(seed), ["a", "b"], {}
    while len(ranks) < 25:
        left, right = rng.choices([token for token in tokens if len(token) < 5], k=2)
        ranks.setdefault((left, right), len(ranks))
        tokens += [] if left + right in tokens else [left + right]
    merges = [
        tuple(map(tokens.index, (left, right, left + right))) for left, right in ranks
    ]
    if any(
        reference_bpe_merge(part, ranks)
        == [part]
        != reference_bpe_merge(part, dict(itertools.islice(ranks.items(), rank)))
        for parts, rank in ranks.items()
        for part in parts
    ):
        with pytest.raises(ValueError, match="only a later merge makes"):
            bpe.PrefixEncoder({"a": 0, "b": 1}, merges)
        return
    encoder = bpe.PrefixEncoder({"a": 0, "b": 1}, merges)
    for word in map("".join, itertools.product("ab", repeat=9)):
        assert [tokens[token] for token in encoder.encode(word)] == reference_bpe_merge(
            word, ranks
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_edge_case_texts_match_reference_tokenizer(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_all_fragment_triples_match_reference_tokenizer(pair):
    assert_matches_reference_tokenizer(
        pair, list(map("".join, itertools.product(TEXT_FRAGMENTS, repeat=3)))
    )


def test_unicode_scripts_and_long_words_match_reference_tokenizer_with_small_cache(
    pair,
):
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 13)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    unicode_texts = [
        "".join(characters[start : start + 50]) for start in range(0, 16_000, 50)
    ]
    with mock.patch.object(bpe, "MEMO_ENTRIES", 5000):
        assert_matches_reference_tokenizer(
            pair,
            [
                *unicode_texts,
                "a" * 100_001,
                "ha" * 20_000,
                "!" * 5_000,
                " " * 999 + "x",
            ],
        )


def test_decode_skips_unknown_and_null_ids(pair):
    tokenizer, reference = pair
    token_ids = pa.array([[158, 10**6, 300, None, -1], None, []], pa.list_(pa.int32()))
    assert tokenizer.decode(token_ids).to_pylist() == [
        reference.decode([158, 300]),
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer_config():
    unsupported_config = json.loads(read_tokenizer_file("byte_bpe_50k.json")) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="pre_tokenizer"):
        bpe.BpeTokenizer(json.dumps(unsupported_config))


def test_round_trips_edge_case_rows(spark):
    tokenizer = bpe.BpeTokenizer.from_file("byte_bpe_50k.json")
    texts = [
        (1, None),
        (2, ""),
        (None, " Two  spaces\n"),
        (3, "日本語"),
        (3, "日本語"),
        (4, "many words " * 200_000),
    ]
    # Deliberately invalid UTF-8: a lead byte with no continuation byte.
    invalid_utf8_df = spark.range(5, 6).select("id", unhex(lit("61C3")).cast("string"))
    docs_df = with_conflicting_columns(documents(spark, texts).union(invalid_utf8_df))
    actual = (
        bpe.decode_ids(bpe.encode_texts(docs_df, tokenizer), tokenizer)
        .drop("text", "token_ids")
        .collect()
    )
    assert [row.decoded for row in actual] == [text or "" for _, text in texts] + ["a�"]
    assert_conflicting_columns_unchanged(actual)


def test_query_digests_match_reference_tokenizer(spark):
    reference = Tokenizer.from_str(read_tokenizer_file(queries.VOCABULARY))
    data_dir = get_data_dir("sf0.001")
    expected = []
    for doc_id, text in rows(
        queries.table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert rows(queries.bpe_round_trip(spark, data_dir)) == expected
