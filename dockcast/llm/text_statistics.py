"""Language-agnostic, document-level text statistics used as features by the quality classifier.

All values lie between 0 and 1. Ratios are smoothed so that a few characters in a short text do not give extreme values.
"""

import math
import unicodedata

import numpy as np

CHARACTER_CLASSES = [
    "letter",
    "upper",
    "digit",
    "space",
    "line_feed",
    "stop",
    "comma",
    "outcry",
    "symbol",
    "broken",
]
WORD_STATISTICS = [
    "short_words",
    "long_words",
    "top_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
]
STATISTIC_NAMES = [
    *CHARACTER_CLASSES[1:],
    *WORD_STATISTICS,
    "repeated_lines",
    "brevity",
]

_DAMPING_CHARACTERS = 40
_DAMPING_WORDS = 8
_DAMPING_LINES = 2
_SHORT_WORD, _LONG_WORD = 3, 20
# Common prose punctuation in Latin, CJK, Arabic and Devanagari scripts. Other punctuation is classified as a symbol.
_CHARACTERS_BY_CLASS = {
    "line_feed": "\n",
    "stop": ".。।",
    "comma": ",;:、，،'’\"“”«»()-–—",
    "outcry": "!?！？؟",
    "broken": "�",
}
_CLASS_BY_CATEGORY = {
    "Lu": "upper",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "symbol",
    "S": "symbol",
}


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    class_name = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "broken"
    )
    return "space" if character.isspace() else class_name


def _build_class_table() -> np.ndarray:
    """Build the class lookup table for BMP code points. The last entry covers all higher ones, mostly emoji."""
    table = np.array(
        [
            CHARACTER_CLASSES.index(name)
            for name in [*map(_classify_character, map(chr, range(2**16))), "symbol"]
        ]
    )
    for name, characters in _CHARACTERS_BY_CLASS.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table.astype(np.uint8)


_CLASS_TABLE = _build_class_table()


def text_statistics(text: str) -> list[float]:
    """Compute the statistics of a text, in ``STATISTIC_NAMES`` order."""
    classes = _CLASS_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    class_ratios = np.bincount(classes, minlength=len(CHARACTER_CLASSES))[1:] / (
        len(text) + _DAMPING_CHARACTERS
    )
    words = text.split()
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    return [
        *class_ratios.tolist(),
        *(count / (len(words) + _DAMPING_WORDS) for count in _word_counts(words)),
        (len(lines) - len(set(lines))) / (len(lines) + _DAMPING_LINES),
        1 / math.sqrt(1 + len(words)),
    ]


def _word_counts(words: list[str]) -> list[int]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # Encode each word as the index of its first occurrence.
    word_ids = np.fromiter(
        map({}.setdefault, words, range(len(words))), np.int64, len(words)
    )
    frequencies = np.bincount(word_ids, minlength=1)
    bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )[1]
    trigram_ids = np.sort(bigram_ids * len(words) + word_ids[2:])
    return [
        np.count_nonzero(lengths <= _SHORT_WORD),
        np.count_nonzero(lengths >= _LONG_WORD),
        max(int(frequencies.max()) - 1, 0),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        len(words) - np.count_nonzero(frequencies),
        np.count_nonzero(trigram_ids[1:] == trigram_ids[:-1]),
    ]
