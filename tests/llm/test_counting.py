"""Sums of count vectors over all rows."""

import numpy as np
import pytest

from etalens.llm.counting import SLICE, summed_vector


@pytest.mark.parametrize("kind, most", [(np.int64, 3 << 32), (np.uint32, 2**32 - 1)])
def test_sums_in_the_kind_asked_for(spark, kind, most):
    def add(batch, total):
        total[0] += batch.num_rows
        total[SLICE + 1] += batch.num_rows << 32

    got = summed_vector(spark.range(3, numPartitions=2), SLICE + 2, add, kind)
    assert got.dtype == kind and got[0] == 3 and got[SLICE + 1] == most and np.count_nonzero(got) == 2
