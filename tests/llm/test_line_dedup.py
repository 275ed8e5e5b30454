import itertools
import random
from unittest import mock

import pytest
import xxhash
from pyspark.sql.functions import lit

from dockcast.llm import line_dedup, queries
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    assert_no_slow_operators,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_data_dir, rows


def reference_chunks(
    lines: list[str], window: int, divisor: int
) -> list[tuple[str, ...]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    is_candidate = [False]
    rolling_hash = 0
    for pos, incoming in enumerate(hashes):
        outgoing = hashes[pos - window] if pos >= window else 0
        rolling_hash = (
            (rolling_hash << 1 | rolling_hash >> 63)
            ^ (outgoing << window | outgoing >> 64 - window)
            ^ incoming
        ) % 2**64
        is_candidate.append((rolling_hash - (rolling_hash >> 63 << 64)) % divisor == 0)
    boundaries = [
        line_no
        for line_no in range(2, len(lines) - 1)
        if is_candidate[line_no] and not is_candidate[line_no - 1]
    ]
    return [
        tuple(lines[start:end])
        for start, end in itertools.pairwise([0, *boundaries, len(lines)])
    ]


def reference_line_dedup(
    docs: list[tuple], window: int = 2, divisor: int = 2
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        retained_lines = []
        for chunk in reference_chunks(text.split("\n"), window, divisor):
            if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return results


def make_repetitive_documents() -> list[tuple]:
    rng = random.Random(0)
    lines = ["one", "two", "Two", "three\r", "four", "é", "", " "]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 40))))
        for doc_id in range(150)
    ]


@pytest.mark.parametrize(("window", "divisor"), [(2, 2), (3, 3)])
def test_dedup_matches_brute_force(spark, window, divisor):
    docs = make_repetitive_documents()
    actual = rows(
        line_dedup.remove_repeated_chunks(
            documents(spark, docs).repartition(5), window, divisor
        )
    )
    assert actual == reference_line_dedup(docs, window, divisor)
    assert sum(n_removed for _, _, n_removed in actual) > 100


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    docs = make_repetitive_documents()
    with mock.patch.object(line_dedup, "chunk_hash", lambda lines: lit(0)):
        assert rows(
            line_dedup.remove_repeated_chunks(documents(spark, docs))
        ) == reference_line_dedup(docs)


def test_detects_duplicate_passage_at_any_line_offset(spark, capsys):
    passage = generate_text(0, 60, "\n")
    docs = [
        (
            offset,
            "\n".join(
                [
                    generate_text(offset, offset, "\n"),
                    passage,
                    generate_text(50 + offset, 1),
                ]
            ),
        )
        for offset in range(1, 8)
    ]
    deduped_df = line_dedup.remove_repeated_chunks(documents(spark, docs))
    actual = collect_by_key(deduped_df, "doc_id")
    assert actual[1].text == docs[0][1]
    for offset in range(2, 8):
        assert 45 <= actual[offset].n_lines_removed <= 60 and actual[
            offset
        ].text.startswith(generate_text(offset, offset, "\n"))
    assert_no_slow_operators(deduped_df, capsys)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(60_000)))
    unchanged = [(1, None), (2, ""), (3, "\n\n\n"), (4, "\n\n\n"), (5, "a"), (6, "a")]
    unchanged += [(7, long_text), (7, long_text), (7, "x\ny")]
    docs_df = with_conflicting_columns(
        documents(spark, [*unchanged, (8, long_text), (None, "x\ny")])
    )
    deduped_df = line_dedup.remove_repeated_chunks(docs_df)
    expected = [(None, "", 2), *((*row, 0) for row in unchanged), (8, "", 60_000)]
    assert rows(deduped_df, "doc_id", "text", "n_lines_removed") == expected
    assert_conflicting_columns_unchanged(deduped_df.collect())


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    docs = rows(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    assert rows(queries.line_dedup(spark, data_dir)) == reference_line_dedup(docs)
