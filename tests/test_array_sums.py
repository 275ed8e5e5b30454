import numpy as np
import pytest

from dockcast.array_sums import sum_arrays


@pytest.mark.parametrize(("size", "n_collected"), [(100, 6), (2**20, 1)])
def test_large_partial_sums_are_reduced_before_collect(
    spark, monkeypatch, size, n_collected
):
    df = spark.range(600, numPartitions=6)
    collected_tables = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    def compute_partial_sums(batches):
        return (np.arange(size) * batch["id"].to_numpy().sum() for batch in batches)

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    np.testing.assert_array_equal(
        sum_arrays(df, compute_partial_sums, size, np.int64),
        np.arange(size) * sum(range(600)),
    )
    assert list(map(len, collected_tables)) == [n_collected]
