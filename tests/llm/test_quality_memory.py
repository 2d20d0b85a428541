"""Measuring texts for the quality rules takes little memory, however many texts come at once."""

import tracemalloc

import numpy as np
import pyarrow as pa

from hailstat.llm import quality_rules
from hailstat.llm.perplexity import NgramModel


def test_many_texts_are_measured_in_small_blocks():
    none = np.zeros(0, np.uint64)
    model = NgramModel(none, np.zeros(0, np.float32), none, np.zeros(0, np.float32), -5.0)
    words = np.random.default_rng(2).integers(0, 5000, (2000, 200)).astype(str)
    texts = pa.array([" ".join(row) for row in words])  # numbers as made-up words
    quality_rules.measure(texts[:1], model)  # tables that are kept for all later texts
    tracemalloc.start()
    try:
        found = quality_rules.measure(texts, model)
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()
    assert set(found["n_words"].to_pylist()) == {200}
