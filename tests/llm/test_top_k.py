import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dockcast.frames import create_small_df
from dockcast.llm.top_k import exact_top_k, highest
from dockcast.llm.vectors import as_sparse
from tests.llm.support import with_conflicting_columns
from tests.support import rows

SPARSE_VECTOR_SCHEMA = "vec_id long, entries array<struct<term: long, weight: long>>"


@given(st.lists(st.integers(-3, 3)), st.integers(1, 8))
def test_highest_breaks_ties_by_lowest_index(scores, k):
    expected = sorted(range(len(scores)), key=lambda i: -scores[i])[:k]
    assert sorted(highest(np.array(scores), k)) == sorted(expected)


def test_sharded_top_k_matches_brute_force_including_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (300, 12)) * (rng.random((300, 12)) < 0.3)
    vectors[200:] = vectors[7]
    df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    df = df.select("vec_id", as_sparse(col("vector")).alias("entries"))
    expected = []
    for query_id in range(0, 300, 7):
        ranked = sorted(
            (-score, candidate_id)
            for candidate_id, score in enumerate(vectors @ vectors[query_id])
            if candidate_id != query_id
        )
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:5], 1)
        ]
    assert (
        rows(exact_top_k(df.filter("vec_id % 7 = 0"), df, k=5, entries_per_task=60))
        == expected
    )


def test_handles_nulls_duplicates_empty_vectors_and_overflow(spark):
    queries = create_small_df(
        spark,
        [(1, [(5, 1), (5, 1), (10**12, 4)]), (1, [(6, 1)]), (None, [(5, 1)]), (9, [])],
        SPARSE_VECTOR_SCHEMA,
    )
    invalid_rows = [(None, [(5, 9)]), (7, None), (8, [(5, None)])]
    candidates = [
        (1, [(5, 3)]),
        (2, [(5, -1), (5, -2)]),
        (3, []),
        (3, []),
        (4, [(10**12, 2**62)]),
        *invalid_rows,
    ]
    result_df = exact_top_k(
        queries,
        with_conflicting_columns(
            create_small_df(spark, candidates, SPARSE_VECTOR_SCHEMA)
        ),
        skip_own_id=False,
    )
    empty_query_rows = [(9, rank, rank, 0) for rank in range(1, 5)]
    assert rows(result_df) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 1, 6),
        (1, 3, 3, 0),
        (1, 4, 2, -6),
        *empty_query_rows,
    ]
