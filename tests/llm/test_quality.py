import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockcast.frames import create_small_df
from dockcast.llm import queries
from dockcast.llm.quality import (
    N_WEIGHTS,
    Summary,
    minimise_risk,
    non_negative_risk,
    score_quality,
)
from dockcast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_data_dir, rows


@given(st.text())
def test_statistics_are_between_zero_and_one(text):
    values = text_statistics(text)
    assert len(values) == len(STATISTIC_NAMES) and all(
        0 <= value <= 1 for value in values
    )


def test_repetition_statistics_cover_entire_text():
    actual = dict(
        zip(STATISTIC_NAMES, text_statistics("a b c a b c\nd d\nd d"), strict=True)
    )
    expected_counts = {
        "top_word": 3,
        "doubled_words": 3,
        "repeated_words": 6,
        "repeated_triples": 2,
    }
    assert {
        name: round(actual[name] * 18) for name in expected_counts
    } == expected_counts
    assert actual["repeated_lines"] == 1 / 5


def test_negative_class_risk_is_clamped_at_zero():
    assert non_negative_risk(0.5, trusted_score=0.8, corpus_score=0.7) == pytest.approx(
        0.1 + 0.3
    )
    assert non_negative_risk(0.5, trusted_score=0.8, corpus_score=0.1) == pytest.approx(
        0.1
    )


@pytest.mark.parametrize("prior", [0.15, 0.5, 0.9])
def test_recovers_prior_and_classes_from_positive_unlabeled_data(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(20_000) < prior
    features = rng.normal(0.3, 0.05, (len(is_positive), N_WEIGHTS))
    features[:, 0] = 1
    features[~is_positive, rng.integers(1, 4, (~is_positive).sum())] += 0.5
    groups = features[is_positive & (rng.random(len(is_positive)) < 0.2)], features

    model = minimise_risk(
        lambda weights: [Summary.of(Summary.sums(group, weights)) for group in groups],
        8,
        1e-4,
    )
    assert model.prior == pytest.approx(prior, abs=0.02)
    assert np.mean((features @ model.weights >= 0) == is_positive) > 0.98


def test_predicts_held_out_labels_without_leakage(spark):
    data_dir = get_data_dir("sf0.01")
    scored = collect_by_key(queries.quality_classifier(spark, data_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    assert not any(
        scored[row.doc_id].held_out
        for row in queries.load_trusted_documents(spark, data_dir).collect()
    )
    labels = [
        row
        for row in queries.table(spark, data_dir, "labels").collect()
        if scored[row.doc_id].held_out
    ]
    for quality, min_recall in (1, 0.98), (0, 0.9):
        predictions = [
            scored[row.doc_id].predicted for row in labels if row.quality == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0


def test_handles_edge_case_rows(spark):
    # Synthetic spam: all-caps text and repeated words.
    spam = [
        (100 + n, "BUY!! NOW!! " * (20 + n) if n % 2 else "spam " * (50 + n))
        for n in range(20)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, generate_text(1)),
        (1, generate_text(1)),
        (202, generate_text(1) + " spam" * 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*((n, generate_text(n)) for n in range(80)), *spam, *edge_cases]
        )
    )
    trusted_df = create_small_df(
        spark, [(n,) for n in [*range(0, 80, 2), 0, None, 999]], "doc_id long"
    )
    actual = score_quality(docs_df, trusted_df).collect()
    assert len(actual) == 105 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert {row.doc_id for row in actual if not row.predicted} - {200, 201} == {
        *range(100, 120),
        202,
    }
    assert (
        len({row.score for row in actual if row.text == generate_text(1)})
        == len({r.score for r in actual if not r.text})
        == 1
    )
    assert_conflicting_columns_unchanged(actual)


def test_accepts_all_documents_when_trusted_set_is_empty(spark):
    scored_df = score_quality(
        documents(spark, [(1, "text")]),
        create_small_df(spark, [], "doc_id long"),
        ["doc_id"],
    )
    assert rows(scored_df) == [(1, 0.5, 1)]
