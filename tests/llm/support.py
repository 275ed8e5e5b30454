"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.frames import create_small_df

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "key",
        "Key_",
        "row",
        "details",
        "node",
        "root",
        "cell",
        "count",
        "features",
        "trusted",
        "rate",
        "draw",
        "batch",
    ),
    *(
        "suspects",
        "spared",
        "chunk",
        "content",
        "seen",
        "cut",
        "span",
        "round_trip",
        "others",
        "digest",
        "a.b",
        "c`d",
    ),
]
# Keep many small partitions to mimic a cluster, where each task sees only a fraction of a table.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "pé",
    "zu",
    "an",
    "or",
    "ß",
    "el",
]


def generate_sentence(rng: random.Random, n_words: int = 9) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def generate_text(seed: int, n_sentences: int = 12, separator: str = " ") -> str:
    rng = random.Random(seed)
    return separator.join(
        generate_sentence(rng, rng.randint(6, 12)) for _ in range(n_sentences)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_unchanged(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    component_ids = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def assert_no_slow_operators(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]
