import itertools
import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from dockcast.frames import create_small_df
from dockcast.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    assert_no_slow_operators,
    with_conflicting_columns,
)
from tests.support import collect_by_key, rows

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 9990 THEN 'books' ELSE 'rare' END AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "'some text' AS text", source_expr
    )


def reference_poisson_quantile(mean: float, uniform: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_is_exact_for_small_and_large_means(spark):
    cases = list(
        itertools.product(
            [0.0, 1e-9, 0.3, 1.0, 7.5, 2000.0], [1e-6, 0.2, 0.5, 0.97, 0.999999]
        )
    )
    cases_df = create_small_df(spark, cases, "mean double, uniform double")
    actual = rows(
        cases_df.withColumn("count", poisson_quantile(col("mean"), col("uniform")))
    )
    assert actual == [(*case, reference_poisson_quantile(*case)) for case in cases]


def test_mix_matches_weights_with_poisson_counts_in_random_order(corpus, capsys):
    mixed_df = mix_sources(
        corpus, {"web": 3, "books": 4, "rare": 3, "absent": 5}, epochs=2
    )
    actual = mixed_df.collect()
    assert Counter(row.source for row in actual) == pytest.approx(
        {"web": 6000, "books": 8000, "rare": 6000}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in actual)
    assert statistics.variance(
        copy_counts[doc_id] for doc_id in range(9000)
    ) == pytest.approx(2 / 3, rel=0.1)
    assert {(row.doc_id, row.copy_no) for row in actual} == {
        (key, n) for key in copy_counts for n in range(copy_counts[key])
    }
    assert (
        abs(statistics.correlation(range(len(actual)), [row.doc_id for row in actual]))
        < 0.03
    )
    assert_no_slow_operators(mixed_df, capsys)


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def sample_rows(docs_df, seed):
        return rows(mix_sources(docs_df, seed=seed), "shuffle_key", "doc_id")

    assert (
        sample_rows(corpus.repartition(3), 1)
        == sample_rows(corpus, 1)
        != sample_rows(corpus, 2)
    )


def test_temperature_flattens_source_distribution_by_character_count(spark):
    docs_df = create_small_df(
        spark, [(1, "x" * 899, "web"), (2, "x" * 98, None), (3, None, None)], SCHEMA
    )
    rates = collect_by_key(compute_source_rates(docs_df, temperature=2), "source")
    assert tuple(rates["web"])[1:] == pytest.approx((900, 0.75, 750 / 900))
    assert tuple(rates[None])[1:] == pytest.approx((100, 0.25, 2.5))


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, None, None),
        (1, "", "a"),
        (1, "", "a"),
        (2, "long " * 100_000, "a"),
        (3, "unwanted", "b"),
    ]
    docs_df = with_conflicting_columns(create_small_df(spark, edge_cases, SCHEMA))
    actual = mix_sources(docs_df, {None: 1, "a": 3}, epochs=10, size=lit(1)).collect()
    assert {row.doc_id for row in actual} == {None, 1, 2}
    assert set(Counter(row.copy_no for row in actual if row.doc_id == 1).values()) == {
        2
    }
    assert_conflicting_columns_unchanged(actual)
    assert mix_sources(docs_df, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs_df, {"a": -1})
