import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from dockcast.frames import create_small_df
from dockcast.llm import queries, simhash
from dockcast.llm.components import find_roots
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_data_dir, rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def reference_near_duplicate_pairs(
    fingerprints: dict, max_distance: int
) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def make_random_walk_fingerprints(
    n_walks: int, n_steps: int, max_bit_flips: int
) -> np.ndarray:
    rng, visited = random.Random(3), set()
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
            )
            visited.add(value)
    return np.array(sorted(visited), np.uint64).view(np.int64)


@given(st.text("aAbÉé\x1c  \t\n\x0b\x0c\r", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_fingerprint_counts_all_shingles_of_long_text():
    text = "a " * 70_000 + "b " * 70_100
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash("b b b b")


def test_pivot_filter_matches_brute_force_and_prunes_most_pairs():
    distances = simhash.compute_pivot_distances(
        make_random_walk_fingerprints(60, 10, 6)
    )
    candidate_pairs = {
        pair
        for batch in simhash.find_candidate_pairs(distances, distances, 4)
        for pair in zip(*batch)
    }
    assert candidate_pairs == set(
        zip(*np.nonzero(np.abs(distances[:, None] - distances).max(axis=2) <= 4))
    )
    assert len(candidate_pairs) < 0.01 * len(distances) ** 2


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**10, 10**13])
@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_near_duplicates_share_cell_at_any_corpus_size(n_fingerprints, max_distance):
    fingerprints = make_random_walk_fingerprints(20, 20, 7)
    cells = simhash.assign_cells(
        simhash.compute_pivot_distances(fingerprints),
        simhash.choose_cell_layout(n_fingerprints, max_distance, 2048),
    )
    pairs = reference_near_duplicate_pairs(
        dict(enumerate(fingerprints.tolist())), max_distance
    )
    assert all((cells[a] == cells[b]).any() for a, b in pairs)


def test_components_match_brute_force_with_skewed_cells(spark):
    dense_cluster = [
        sum(1 << bit for bit in bits) for bits in itertools.combinations(range(10), 4)
    ]
    fingerprints = {
        value: value
        for value in [
            *make_random_walk_fingerprints(30, 12, 6).tolist(),
            *dense_cluster,
        ]
    }
    nodes_df = create_small_df(spark, [(value,) for value in fingerprints], "node long")
    roots = dict(
        rows(
            find_roots(
                simhash.link_fingerprints(nodes_df, max_distance=4, block_rows=16)
            )
        )
    )
    assert fingerprints | roots == reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 4)
    )


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in queries.table(spark, data_dir, "documents").collect()
    }
    components = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 4)
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert rows(queries.simhash_near_dedup(spark, data_dir)) == expected


EDGE_CASE_ROWS = [
    *[
        (5, generate_text(1, 200)),
        (5, generate_text(1, 200)),
        (8, generate_text(1, 200) + " More."),
        (None, generate_text(1, 200)),
    ],
    *[
        (3, None),
        (4, ""),
        (6, " \n"),
        (5, generate_text(2)),
        (None, generate_text(3)),
        (None, generate_text(3)),
    ],
]


def test_assigns_components_to_edge_case_rows(spark):
    clustered_df = simhash.cluster_by_simhash(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (None, None),
        (None, None),
        (None, 5),
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (5, 5),
        (6, 3),
        (8, 5),
    ]
    assert rows(clustered_df, "doc_id", "component_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    retained_rows = collect_by_key(
        simhash.drop_near_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ),
        "doc_id",
        "text",
    )
    assert set(retained_rows) == {
        (5, generate_text(1, 200)),
        (3, None),
        (5, generate_text(2)),
        (None, generate_text(3)),
    }
    assert_conflicting_columns_unchanged(list(retained_rows.values()))


def test_shingle_hash_matches_spark_xxhash64(spark):
    docs_df = documents(spark, [(1, "one two  THREE")])
    [(actual, expected)] = docs_df.select(
        simhash.fingerprint_column(), xxhash64(lit("one two three"))
    ).collect()
    assert actual == expected
