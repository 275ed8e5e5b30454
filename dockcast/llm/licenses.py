"""Detection of license texts and notices by patience alignment.

Words that occur exactly once in both a passage and a template are anchors. The longest sequence of anchors in the same
order on both sides is kept, and the gaps between them are aligned recursively, since more words are unique within a
gap. *Coverage* is the fraction of the template's words that are aligned.

Texts are aligned over a sliding window, since a notice may occur twice or use words that are common elsewhere. Windows
with too few of a template's words to reach the minimum coverage are skipped, which loses no matches.
"""

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from dockcast.llm.batches import as_text, map_texts
from dockcast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Maximum match length as a multiple of the template's word count, which leaves room for names and inserted text.
MAX_MATCH_LENGTH_RATIO = 1.5
# Version numbers are tokenized as single words.
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# Spellings that the SPDX matching guidelines treat as equivalent.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
}
_MATCHES_TYPE = "array<struct<license: string, coverage: double, start: int, end: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add ``license_matches`` to every row, along with the ``license`` and ``coverage`` of the best match.

    A match is ``(license, coverage, start, end)``, with character offsets into the full text. Case, punctuation and
    whitespace are ignored. Matches are ranked by aligned minus missing words, then by position and license name. A
    match that overlaps a higher-ranked one is dropped.

    Null and empty texts, and those without a notice, get no matches, a null license and coverage 0. Rows are scanned
    independently without a shuffle, so ids and duplicate rows do not affect the result.
    """
    scanner = LicenseScanner(templates, min_coverage)
    scanned = docs.withColumn(
        "license_matches",
        map_texts(lambda text: scanner.scan(as_text(text)), _MATCHES_TYPE),
    )
    best = get("license_matches", 0)
    return scanned.withColumns(
        {"license": best["license"], "coverage": coalesce(best["coverage"], lit(0.0))}
    )


class LicenseMatch(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


class LicenseScanner:
    def __init__(
        self,
        templates: Iterable[LicenseTemplate] = DEFAULT_TEMPLATES,
        min_coverage: float = 0.75,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("The least coverage must lie in (0, 1]")
        self.patterns = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self.vocabulary = {word for pattern in self.patterns for word in pattern.words}

    def scan(self, text: str) -> list[LicenseMatch]:
        words = _tokenize(text)
        known_words = self.vocabulary.intersection(words)
        hits = [
            hit
            for pattern in self.patterns
            if pattern.key_words <= known_words
            for hit in pattern.find(words)
        ]
        if not hits:
            return []
        spans = [
            word.span() for word in _WORD.finditer(_lower_preserving_offsets(text))
        ]
        is_matched = [False] * len(words)
        matches = []
        for _, start, end, license_id, coverage in sorted(hits):
            if not any(is_matched[start:end]):
                is_matched[start:end] = [True] * (end - start)
                matches.append(
                    LicenseMatch(
                        license_id, coverage, spans[start][0], spans[end - 1][1]
                    )
                )
        return matches


class _CompiledTemplate:
    """A tokenized template with the keywords and minimum number of aligned words required for a match."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        parts = [_tokenize(part) for part in re.split("[{}]", template.text)]
        tagged_words = [
            (word, index % 2) for index, part in enumerate(parts) for word in part
        ]
        if not tagged_words:
            raise ValueError(f"The template of {template.license} has no words")
        self.license = template.license
        self.words = [word for word, _ in tagged_words]
        self.key_places = {
            pos for pos, (_, is_keyword) in enumerate(tagged_words) if is_keyword
        }
        self.key_words = {self.words[pos] for pos in self.key_places}
        self.counts = Counter(self.words)
        self.needed = math.ceil(min_coverage * len(self.words) - 1e-9)
        self.reach = int(MAX_MATCH_LENGTH_RATIO * len(self.words))

    def find(self, words: list[str]) -> Iterator[tuple[int, int, int, str, float]]:
        """Yield ``(missing minus aligned words, start word, end word, license, coverage)`` for each match."""
        for start, end in self._passages(words):
            pairs = patience_alignment(words[start:end], self.words)
            if len(pairs) >= self.needed and self.key_places.issubset(
                pos for _, pos in pairs
            ):
                span = start + pairs[0][0], start + pairs[-1][0] + 1
                yield len(self.words) - 2 * len(pairs), *span, self.license, len(
                    pairs
                ) / len(self.words)

    def _passages(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield the bounds of each sliding window that contains enough of the template's words, in any order."""
        positions = [pos for pos, word in enumerate(words) if word in self.counts]
        missing_counts = self.counts.copy()
        n_shared = 0
        cursor = 0
        for start in positions:
            while cursor < len(positions) and positions[cursor] < start + self.reach:
                next_word = words[positions[cursor]]
                n_shared += missing_counts[next_word] > 0
                missing_counts[next_word] -= 1
                cursor += 1
            if n_shared >= self.needed:
                yield start, positions[cursor - 1] + 1
            missing_counts[words[start]] += 1
            n_shared -= missing_counts[words[start]] > 0


def patience_alignment(
    text: Sequence[str], template: Sequence[str]
) -> list[tuple[int, int]]:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both indices.

    In each gap, starting with the full sequences, the common prefix and suffix are paired first. The remainder is
    split at its anchors into smaller gaps; a gap without anchors stays unaligned.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        for edge, rest in (0, slice(1, None)), (-1, slice(-1)):
            while (
                text_gap
                and template_gap
                and text[text_gap[edge]] == template[template_gap[edge]]
            ):
                pairs.append((text_gap[edge], template_gap[edge]))
                text_gap = text_gap[rest]
                template_gap = template_gap[rest]
        if not (text_gap and template_gap):
            continue
        text_index, template_index = _unique_word_positions(
            text, text_gap
        ), _unique_word_positions(template, template_gap)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        )
        if anchors:
            pairs += anchors
            bounds = [
                (text_gap.start - 1, template_gap.start - 1),
                *anchors,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text while preserving offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "I").lower()


def _tokenize(text: str) -> list[str]:
    words = _WORD.findall(_lower_preserving_offsets(text))
    return (
        words
        if _SPELLING_VARIANTS.keys().isdisjoint(words)
        else [_SPELLING_VARIANTS.get(word, word) for word in words]
    )
