"""Counting repeated n-grams: right, and without several copies of them in memory."""

import tracemalloc

import numpy as np
import pytest

from hailstat.llm import jaccard_join as jj


@pytest.mark.parametrize("values", [[], [7], [7, 7], [3, 1, 3, 2, 1, 3], [1, 2, 3], [5] * 9])
def test_repeated_values(values):
    grams, n = jj.repeated(np.array(values, np.uint64))
    assert dict(zip(grams.tolist(), n.tolist(), strict=True)) == {v: values.count(v) for v in values if values.count(v) > 1}


def test_takes_less_memory_than_the_values():
    values = np.random.default_rng(1).integers(0, 1 << 40, 1 << 20).astype(np.uint64)
    tracemalloc.start()
    try:
        jj.repeated(values)
        assert tracemalloc.get_traced_memory()[1] < values.nbytes
    finally:
        tracemalloc.stop()
