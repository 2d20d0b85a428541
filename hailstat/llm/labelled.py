"""Labelled documents for fitting classifiers, with a fixed part held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstat.llm.text_columns import stored


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is never learned from: crc32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    max_documents: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with their 0/1 label, without those held out: (text, label).

    Of more than ``max_documents`` labelled ids, those with the smallest hash
    are taken, so the id list that is broadcast has a fixed bound.  Rows whose
    id or label is null are left out; a null text counts as empty.
    """
    ids = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull() & ~held_out(doc_id, folds, fold))
        .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    )
    picked = docs.join(F.broadcast(ids), F.col(doc_id) == F.col("_id"))
    return stored(picked.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), "label"), "labelled")
