"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstat.llm.text_columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node it is connected with.

    Each round takes the smallest label among a node's neighbours, then the
    label of that label, so stars settle in two rounds and chains in about as
    many rounds as their length has binary digits.  Only label tables are
    written; a node with very many links is a sum of partial minima.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = stored(both.where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        now = stored(lower.join(of_label, "label").select("node", "old", F.least("label", "root").alias("label")),
                     "labels")
        changed = now.where("label <> old").limit(1).count()
        labels = now.select("node", "label")
        if not changed:
            return labels
