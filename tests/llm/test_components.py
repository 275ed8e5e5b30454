import itertools
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dockcast.frames import create_small_df
from dockcast.llm import components
from dockcast.llm.batches import slice_by_size
from dockcast.llm.tiles import TILE_KEY, replicate_to_tiles
from tests.llm.support import NO_COALESCE_CONF, reference_connected_components
from tests.support import rows, session_settings


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_matches_reference_components(edges):
    roots = np.arange(30)
    for batch in edges[::2], edges[1::2]:
        components.union_in_place(roots, *np.array(batch, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(30), edges)


@given(st.lists(st.integers(0, 30)))
def test_slice_by_size_covers_all_rows_in_bounded_batches(sizes):
    batches = [
        sizes[row_slice]
        for row_slice in slice_by_size(np.array(sizes, np.int64), limit=10)
    ]
    assert list(itertools.chain(*batches)) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


def test_find_roots_resolves_chains_and_stars_split_across_tasks(spark):
    shuffled_nodes = random.Random(1).sample(range(-500, 500), 60)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(1000, 1040)),
        (7000, 7000),
        (1000, 1001),
    ]
    edges += [(3000, leaf) for leaf in range(2000, 2300)]
    with session_settings(spark, NO_COALESCE_CONF), mock.patch.object(
        components, "LINKS_PER_MERGE", 10
    ):
        actual = dict(
            rows(
                components.find_roots(
                    create_small_df(spark, edges, "node long, parent long")
                )
            )
        )
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_each_pair_in_skewed_cell_shares_exactly_one_bounded_tile(spark):
    members = [(node, 1) for node in range(200)] + [(0, 2), (1, 2), (5, 3)]
    tiles = defaultdict(lambda: defaultdict(list))
    tiled_df = replicate_to_tiles(
        create_small_df(spark, members, "node long, cell long"), 20
    )
    for cell, low, high, node, block in tiled_df.select(
        *TILE_KEY, "node", "block"
    ).collect():
        tiles[cell, low, high][block].append(node)
    pair_counts = Counter(
        (cell, *sorted(pair))
        for (cell, low, high), blocks in tiles.items()
        for pair in (
            itertools.combinations(blocks[low], 2)
            if low == high
            else itertools.product(*blocks.values())
        )
    )
    assert pair_counts == dict.fromkeys(
        [(2, 0, 1), *((1, *pair) for pair in itertools.combinations(range(200), 2))], 1
    )
    assert max(sum(map(len, blocks.values())) for blocks in tiles.values()) < 70
