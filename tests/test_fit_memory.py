import tracemalloc

import numpy as np
import pyarrow as pa

from dockcast.models import boosting
from dockcast.models.bundles import bundle_features


def test_task_deserializes_one_block_at_a_time():
    bins = np.random.default_rng(0).integers(64, size=(29, 10_000), dtype=np.uint8)
    serialized_block = boosting._serialize_block(
        bundle_features(bins, []), np.ones(10_000)
    )

    def measure_peak_bytes(n_blocks):
        batch = pa.concat_batches([serialized_block] * n_blocks)
        tracemalloc.start()
        try:
            assert (
                sum(block.residuals.sum() for block in boosting._unpacked([batch], []))
                == 10_000 * n_blocks
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(100) < 2 * measure_peak_bytes(5)
