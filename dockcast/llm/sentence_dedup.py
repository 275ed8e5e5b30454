"""Passage-level deduplication using a sliding window of sentences.

A *span* is a window of consecutive sentences. Spans are hashed and joined across the corpus, and every sentence
covered by a previously seen span is removed. Duplicate detection shuffles only hashes and ids. Hashes are 64-bit,
so with a trillion spans about one in twenty million is a false positive caused by a hash collision.

A passage that is embedded in long sentences, has no punctuation or has been re-wrapped may share no span with its
source. To catch these, word n-grams (*runs*) are hashed as well. Runs are selected by winnowing, which depends only
on nearby words (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting"), so copies of a passage
share at least one run.
"""

import bisect
import functools
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, count, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dockcast.llm.batches import as_text, map_texts, slice_by_size, text_bytes
from dockcast.llm.columns import document_key, join_lookup, unique_column_name
from dockcast.sources.scratch import materialize

# Matches a newline, a Latin or Arabic terminator followed by whitespace, or a CJK or Devanagari terminator (no
# whitespace required). Closing quotes and brackets belong to the preceding sentence.
_SENTENCE_END = re.compile(
    r"""[\n.!?…؟。！？।](?:(?<=\n)|(?<=[。！？।])[」』”’）]*|["'”’»)\]]*(?=\s))"""
)
_SPANS_TYPE = "struct<hashes: array<long>, repeats: boolean>"
_REMOVAL_RESULT_TYPE = "struct<text: string, n_sentences_removed: int, removed_ranges: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class SpanRule:
    """Configuration for splitting a text into spans and runs.

    A span starts at every sentence and covers ``sentences`` sentences, extended if needed to reach ``min_words``.
    The minimum prevents coincidental matches such as "Yes. No. Why?" from being removed. A shorter window also counts
    as a span once it reaches ``long_words``, so duplicates made of a few long sentences are detected too.

    A duplicate passage of ``passage_words`` words is never left intact, regardless of sentence boundaries: duplicate
    runs of half that length are also removed, unless they overlap a duplicate span. Set it to ``None`` to remove only
    whole sentences.
    """

    sentences: int = 3
    min_words: int = 16
    long_words: int = 20
    passage_words: int | None = 51

    def __post_init__(self):
        if not (self.sentences >= 1 and 1 <= self.min_words <= self.long_words):
            raise ValueError(
                "A span needs a sentence and a word at least, and long_words may not be below min_words"
            )
        if self.passage_words is not None and self.passage_words < 2 * self.min_words:
            raise ValueError("passage_words must be at least twice min_words")

    def spans(self, word_counts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the ``[start, end)`` sentence range of each span, in text order."""
        word_offsets = [0, *itertools.accumulate(word_counts)]
        long_ends = [
            bisect.bisect_left(word_offsets, offset + self.long_words)
            for offset in word_offsets
        ]
        for start, offset in enumerate(word_offsets[:-1]):
            end = max(
                start + self.sentences,
                bisect.bisect_left(word_offsets, offset + self.min_words, start),
            )
            if long_ends[start] < min(end, long_ends[start + 1]):
                yield start, long_ends[start]
            if end <= len(word_counts):
                yield start, end

    def runs(self, words: list[str]) -> list[tuple[int, int]]:
        """Return each run's ``[start, end)`` word range. Runs start at the minimum hash in a passage's first half."""
        if self.passage_words is None or len(words) < self.passage_words:
            return []
        run_length = (self.passage_words + 1) // 2
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, words)),
            np.uint64,
            len(words) - run_length + 1,
        )
        return [
            (start, start + run_length)
            for start in _window_minima(hashes, self.passage_words - run_length + 1)
        ]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences covered by duplicate spans from ``text``, keeping every input row.

    Adds ``removed_ranges``, the ``(start, end)`` character offsets of the removed passages in the input text, and
    ``n_sentences_removed``, which includes sentences only partially removed by a run. The first occurrence of a span
    in the document with the smallest id is kept. Spans match if they have the same words and sentence boundaries,
    ignoring whitespace differences.

    Null texts, empty texts and texts too short for a span are unchanged; a fully duplicated text becomes empty.
    Null ids sort last. Rows with the same id, including null, are not deduplicated against each other.
    """
    key_col, seen_col, result_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "seen", "cut")
    )
    hashed = map_texts(
        lambda text: _distinct_span_hashes(as_text(text), rule), _SPANS_TYPE
    )
    hashed = materialize(
        docs.select(document_key().alias(key_col), hashed.alias("spans"))
    )

    doc_id = col(key_col)["doc_id"]
    spans = hashed.select(key_col, explode("spans.hashes").alias("span"))
    owners = spans.groupBy("span").agg(
        F.min(doc_id).alias("owner"), count("*").alias("n_documents")
    )
    shared_spans = join_lookup(
        spans, owners.where(col("n_documents") > 1).select("span", "owner"), "span"
    )
    duplicates = shared_spans.where(~doc_id.eqNullSafe(col("owner"))).select(
        key_col, "span"
    )
    affected = duplicates.unionByName(
        hashed.where("spans.repeats").select(key_col), allowMissingColumns=True
    )

    seen_by_doc = affected.groupBy(key_col).agg(collect_set("span").alias(seen_col))
    joined = join_lookup(
        docs.withColumn(key_col, document_key()), seen_by_doc, key_col, "left"
    )
    output_cols = {
        "text": when(col(seen_col).isNull(), col("text")).otherwise(
            col(result_col)["text"]
        ),
        "n_sentences_removed": col(result_col)["n_sentences_removed"],
        "removed_ranges": col(result_col)["removed_ranges"],
    }
    return (
        joined.withColumn(result_col, _remove_repeats_column(col(seen_col), rule))
        .withColumns(output_cols)
        .drop(key_col, seen_col, result_col)
    )


class TokenizedText:
    """A text split into words, with the word offset of each sentence."""

    def __init__(self, text: str):
        self.text = text
        self.words = []
        self.word_counts = []
        digests = []
        start = 0
        for end in [
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]:
            if words := text[start:end].split():
                self.words += words
                self.word_counts.append(len(words))
                digests.append(xxhash.xxh3_64_digest(" ".join(words).encode()))
            start = end
        self.digests = b"".join(digests)
        self.words_before = [0, *itertools.accumulate(self.word_counts)]

    def hashed_spans(self, rule: SpanRule) -> Iterator[tuple[int, int, int]]:
        """Yield each span's hash as a signed long, followed by its ``[start, end)`` word range."""
        for start, end in rule.spans(self.word_counts):
            digest = xxhash.xxh3_64_intdigest(self.digests[8 * start : 8 * end])
            yield digest - 2**63, self.words_before[start], self.words_before[end]

    def hashed_runs(self, rule: SpanRule) -> Iterator[tuple[int, int, int]]:
        """Yield each run's hash as a signed long, followed by its ``[start, end)`` word range."""
        for start, end in rule.runs(self.words):
            yield xxhash.xxh3_64_intdigest(
                " ".join(self.words[start:end]).encode()
            ) - 2**63, start, end

    def extent(self, start: int, end: int) -> tuple[int, int]:
        """Convert a word range to character offsets, excluding surrounding whitespace."""
        return self._word_ends[start] - len(self.words[start]), self._word_ends[end - 1]

    @functools.cached_property
    def _word_ends(self) -> list[int]:
        end = 0
        return [end := self.text.index(word, end) + len(word) for word in self.words]


def remove_repeats(
    text: str, seen_hashes: set[int], rule: SpanRule
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove spans and runs that are in ``seen_hashes`` or occur earlier in the same text.

    Returns the cleaned text, the number of affected sentences and the removed character ranges.
    """
    if not text:
        return text, 0, []
    tokenized = TokenizedText(text)
    span_mask = bytearray(len(tokenized.words))
    for start, end in _find_repeats(tokenized.hashed_spans(rule), seen_hashes):
        span_mask[start:end] = b"\1" * (end - start)
    is_removed = np.array(span_mask, bool)
    for start, end in _find_repeats(tokenized.hashed_runs(rule), seen_hashes):
        if not any(span_mask[start:end]):
            is_removed[start:end] = True
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    ranges = [
        tokenized.extent(start, end)
        for start, end in boundaries.reshape(-1, 2).tolist()
    ]
    is_sentence_affected = np.logical_or.reduceat(
        is_removed, tokenized.words_before[:-1]
    )
    return _remove_ranges(text, ranges), int(is_sentence_affected.sum()), ranges


def _find_repeats(
    hashed_ranges: Iterable[tuple[int, int, int]], seen_hashes: set[int]
) -> Iterator[tuple[int, int]]:
    """Yield the ranges whose hash is already in ``seen_hashes``, adding each hash to that set in place."""
    for digest, start, end in hashed_ranges:
        if digest in seen_hashes:
            yield start, end
        seen_hashes.add(digest)


def _window_minima(hashes: np.ndarray, window_size: int) -> list[int]:
    """Return the distinct positions of the sliding-window minima of 32-bit hashes. Ties go to the earliest."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = minima.astype(np.uint32)
    return [int(positions[0]), *positions[1:][positions[1:] != positions[:-1]].tolist()]


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Replace each range with a newline if the gap contained one, otherwise a space, or nothing at either end."""
    parts, position = [], 0
    for (start, end), (next_start, _) in itertools.pairwise(
        [*ranges, (len(text), None)]
    ):
        prefix = text[position:start].rstrip()
        next_position = next_start - len(text[end:next_start].lstrip())
        gap = text[position + len(prefix) : next_position]
        parts += [
            prefix,
            (
                ("\n" if "\n" in gap else " ")
                if prefix and next_position < len(text)
                else ""
            ),
        ]
        position = next_position
    return "".join(parts) + text[position:]


def _distinct_span_hashes(text: str, rule: SpanRule) -> tuple[list[int], bool]:
    tokenized = TokenizedText(text)
    hashes = [
        digest
        for digest, _, _ in itertools.chain(
            tokenized.hashed_spans(rule), tokenized.hashed_runs(rule)
        )
    ]
    distinct_hashes = list(dict.fromkeys(hashes))
    return distinct_hashes, len(distinct_hashes) < len(hashes)


def _remove_repeats_column(seen_hashes: Column, rule: SpanRule) -> Column:
    """Apply ``remove_repeats`` as an Arrow UDF. Texts with nothing to remove are not sent to the Python worker."""
    arrow_type = to_arrow_type(DataType.fromDDL(_REMOVAL_RESULT_TYPE))

    def deduplicate_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hashes in batches:
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy()):
                rows = zip(
                    texts[chunk].to_pylist(), hashes[chunk].to_pylist(), strict=True
                )
                yield pa.array(
                    [
                        remove_repeats(as_text(text), set(span_hashes or ()), rule)
                        for text, span_hashes in rows
                    ],
                    arrow_type,
                )

    return arrow_udf(deduplicate_batches, _REMOVAL_RESULT_TYPE)(
        when(seen_hashes.isNull(), lit(b"")).otherwise(text_bytes()), seen_hashes
    )
