import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockcast.llm import queries
from dockcast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from dockcast.llm.licenses import (
    LicenseScanner,
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_data_dir

SCANNER = LicenseScanner()
LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "distributed UNDER the\n# MIT licence": "MIT",
    "under the terms of the GNU Lesser General Public License version 2.1": "LGPL-2.1",
}


def plain(template: LicenseTemplate) -> str:
    return re.sub("[{}]", "", template.text)


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(permutation):
    actual = [
        value
        for _, value in longest_increasing_subsequence(list(enumerate(permutation)))
    ]
    subsequences = (
        list(seq)
        for size in range(8)
        for seq in itertools.combinations(permutation, size)
    )
    increasing = [seq for seq in subsequences if seq == sorted(seq)]
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))


def test_aligns_words_unique_only_within_gap():
    assert patience_alignment("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]
    assert patience_alignment("1a2a3", "4a5a6") == []


def test_each_template_matches_only_its_own_license():
    for template in DEFAULT_TEMPLATES:
        matches = SCANNER.scan(
            f"{generate_text(1)} {plain(template)} {generate_text(2)}"
        )
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1.0)
        ]


@pytest.mark.parametrize(("notice", "name"), LICENSE_NOTICES.items())
def test_detects_every_occurrence_of_notice(notice, name):
    assert [
        match.license
        for match in SCANNER.scan(f"{notice} {notice} {generate_text(1)} {notice}")
    ] == 3 * [name]


def test_edited_license_has_partial_coverage_and_exact_offsets():
    edited = (
        plain(DEFAULT_TEMPLATES[0])
        .strip()
        .replace("THE AUTHORS OR COPYRIGHT", "EXAMPLE LTD AND ITS STAFF OR")
    )
    text = f"İİ {generate_text(1)}\n{edited}\n{generate_text(2)}"
    [match] = SCANNER.scan(text)
    assert (match.license, text[match.start : match.end]) == (
        "MIT",
        edited.removesuffix("."),
    )
    assert 0.95 < match.coverage < 1


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Example License.",
        "All of the seats with viewing rights are reserved.",
        "Licensed under the Apache License, Version 1.1.",
        " ".join(sorted(plain(DEFAULT_TEMPLATES[0]).split())),
    ],
)
def test_word_overlap_alone_does_not_match(text):
    assert SCANNER.scan(text) == []


def test_handles_edge_case_rows_with_custom_templates(spark):
    long_text = "filler " * 300_000 + "For private use only"
    docs_df = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (None, long_text), (None, long_text)])
    )
    actual = scan_licenses(
        docs_df, [LicenseTemplate("Private", "for {private} use only")]
    ).collect()
    assert [(row.license, row.coverage) for row in actual] == 2 * [(None, 0.0)] + 2 * [
        ("Private", 1.0)
    ]
    assert actual[2].license_matches[0].end == len(long_text)
    assert_conflicting_columns_unchanged(actual)


def test_query_matches_substring_search(spark):
    data_dir = get_data_dir("sf0.01")
    actual = collect_by_key(queries.license_scan(spark, data_dir), "doc_id")
    for doc_id, row in collect_by_key(
        queries.table(spark, data_dir, "documents"), "doc_id"
    ).items():
        expected = {
            name for notice, name in LICENSE_NOTICES.items() if notice in row.text
        }
        assert actual[doc_id].licenses == ",".join(sorted(expected))
    assert sum(row.n_matches for row in actual.values()) > 10
