"""Tables of hashes with counts that are small enough, by their own choice of rows, to be given to every worker."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count, of a ladder with 8 steps to each doubling, that at most ``most`` n-grams reach."""
    step = F.floor(8 * F.log2("n")).cast("int")
    total, least = 0, None
    for at, n in sorted(((r[0], r[1]) for r in counts.groupBy(step.alias("s")).count().collect()), reverse=True):
        total += n
        if total > most:
            return least if least is not None else int(2 ** ((at + 1) / 8)) + 1
        least = int(np.ceil(2 ** (at / 8) - 1e-9))
    return 1


def lookup(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a sorted table and whether each hash is there."""
    if not len(table):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


def sorted_table(counts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    rows = counts.where(F.col("n") >= least).select("gram", "n").toArrow()
    grams, n = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], n[order]
