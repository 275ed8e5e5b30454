import itertools
import random
import textwrap

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from dockcast.llm import queries
from dockcast.llm.sentence_dedup import (
    TokenizedText,
    SpanRule,
    remove_repeats,
    remove_repeated_spans,
)
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_data_dir, rows


def split(text: str) -> list[str]:
    tokenized = TokenizedText(text)
    return [
        text[slice(*tokenized.extent(start, end))]
        for start, end in itertools.pairwise(tokenized.words_before)
    ]


def is_dedup_span(word_counts: list[int]) -> bool:
    """Return whether consecutive sentences with these word counts form a span under the default rule."""
    is_full_span = (
        len(word_counts) >= 3
        and sum(word_counts) >= 16
        and (len(word_counts) == 3 or sum(word_counts[:-1]) < 16)
    )
    return (
        is_full_span
        or len(word_counts) < 3
        and sum(word_counts) >= 20 > max(sum(word_counts[1:]), sum(word_counts[:-1]))
    )


def reference_run_starts(words: list[str]) -> list[int]:
    """Return the position of the minimum hash among the first 26 words of each 51-word window (the default rule)."""
    hashes = [xxhash.xxh32_intdigest(word.encode()) for word in words]
    return sorted(
        {
            min(range(start, start + 26), key=hashes.__getitem__)
            for start in range(len(words) - 50)
        }
    )


def reference_sentence_dedup(docs: list[tuple]) -> list[tuple]:
    """Return each document's ID, retained words and number of fully or partly removed sentences."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        sentences, duplicate_sentences = [
            tuple(sentence.split()) for sentence in split(text)
        ], set()
        for start in range(len(sentences)):
            for end in range(start + 1, min(start + 16, len(sentences)) + 1):
                if is_dedup_span(list(map(len, span := tuple(sentences[start:end])))):
                    duplicate_sentences.update(
                        range(start, end) if span in seen else ()
                    )
                    seen.add(span)
        words = [word for sentence in sentences for word in sentence]
        word_to_sentence = [
            sentence_no
            for sentence_no, sentence in enumerate(sentences)
            for _ in sentence
        ]
        removed_positions = {
            pos
            for pos, sentence_no in enumerate(word_to_sentence)
            if sentence_no in duplicate_sentences
        }
        for start in reference_run_starts(words):
            span = tuple(words[start : start + 26])
            if span in seen and duplicate_sentences.isdisjoint(
                word_to_sentence[start : start + 26]
            ):
                removed_positions.update(range(start, start + 26))
            seen.add(span)
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                retained_words,
                len({word_to_sentence[pos] for pos in removed_positions}),
            )
        )
    return results


def outcome(deduped_df) -> list[tuple]:
    return [
        (doc_id, text.split(), n)
        for doc_id, text, n in rows(deduped_df, "doc_id", "text", "n_sentences_removed")
    ]


def test_detects_sentence_boundaries():
    expected = [
        "Pi is 3.14.",
        '"Really?!"',
        "See a.example...",
        "A title",
        "日本語です。",
        "次！",
        "no end",
    ]
    assert (
        split(
            ' Pi is 3.14. "Really?!" See a.example... A title\r\n\n日本語です。次！no end '
        )
        == expected
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("A. B. A. C.", "A. B. C."),
        ("A.\nB. A.\nC.", "A.\nB.\nC."),
        (" A. B. A. B. ", " A. B."),
        ("A. A. C. A. D.\n", "A. C. D.\n"),
    ],
)
def test_removal_collapses_whitespace_and_preserves_line_breaks(text, expected):
    assert remove_repeats(text, set(), SpanRule(1, 1, 1))[0] == expected


def test_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    sentence_pool = [
        generate_sentence(rng, n_words)
        for n_words in (1, 2, 2, 3, 5, 6, 8, 9, 11, 12, 14, 22)
    ]
    docs = [
        (doc_id, " ".join(rng.choices(sentence_pool, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    assert outcome(
        remove_repeated_spans(documents(spark, docs).repartition(5))
    ) == reference_sentence_dedup(docs)


def test_keeps_only_first_occurrence_of_passage_inserted_mid_sentence(spark):
    passage = generate_text(0, 8)
    common_phrases = "Yes. No. Why? Thank you."
    docs = [
        (n, f"{generate_text(n)} word{n} {passage} {generate_text(n + 100)}")
        for n in range(1, 40)
    ]
    docs += [
        (n, f"{generate_text(n)} {common_phrases} {generate_text(n + 100)}")
        for n in range(40, 50)
    ]
    actual = collect_by_key(remove_repeated_spans(documents(spark, docs)), "doc_id")
    for doc_id, text in docs:
        removed = [text[start:end] for start, end in actual[doc_id].removed_ranges]
        assert removed == ([passage.split(". ", 1)[1]] if 1 < doc_id < 40 else [])
        assert actual[doc_id].text == (
            text.replace(removed[0] + " ", "") if removed else text
        )


@given(
    seed=st.integers(0, 10**6),
    stops=st.sets(st.integers(0, 50), max_size=4),
    width=st.integers(30, 3000),
)
def test_duplicate_51_word_passage_is_at_least_partly_removed(seed, stops, width):
    passage = " ".join(f"p{seed}x{pos}{'.' * (pos in stops)}" for pos in range(51))
    first_doc, second_doc = (
        f"{generate_text(n)} before{n} {passage} after{n} {generate_text(n + 1)}"
        for n in (seed, seed + 2)
    )
    second_doc, seen = textwrap.fill(second_doc, width), set()
    assert remove_repeats(first_doc, seen, SpanRule()) == (first_doc, 0, [])
    text, n_sentences, ranges = remove_repeats(second_doc, seen, SpanRule())
    assert n_sentences and passage not in " ".join(text.split())
    assert all(
        " ".join(second_doc[start:end].split()) in passage for start, end in ranges
    )


def test_removes_unpunctuated_duplicate_passage_except_boundary_words(spark):
    passage = " ".join(f"shared{pos}" for pos in range(5000))
    docs_df = documents(spark, [(n, f"before{n} {passage} after{n}") for n in range(3)])
    first_row, *later_rows = outcome(remove_repeated_spans(docs_df))
    assert first_row == (0, ["before0", *passage.split(), "after0"], 0)
    for n, words, n_sentences in later_rows:
        assert (words[0], words[-1], n_sentences) == (
            f"before{n}",
            f"after{n}",
            1,
        ) and len(words) <= 52
    assert [
        n
        for _, _, n in outcome(
            remove_repeated_spans(docs_df, SpanRule(passage_words=None))
        )
    ] == [0, 0, 0]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    other_text = generate_text(2)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Short."),
        (5, "Short."),
        (6, long_text),
        (6, long_text),
        (8, other_text),
    ]
    docs_df = documents(
        spark, [*unchanged, (7, long_text.replace(" ", "  ")), (None, other_text)]
    )
    deduped_df = remove_repeated_spans(with_conflicting_columns(docs_df))
    expected = [
        (None, "", 12),
        *sorted([*((*row, 0) for row in unchanged), (7, "", 20_000)]),
    ]
    assert rows(deduped_df, "doc_id", "text", "n_sentences_removed") == expected
    assert_conflicting_columns_unchanged(deduped_df.collect())


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    docs = rows(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    assert outcome(
        queries.substring_dedup(spark, data_dir)
    ) == reference_sentence_dedup(docs)
