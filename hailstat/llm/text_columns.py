"""Spark-side helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hailstat.session import scratch_path

SLICE_BYTES = 1 << 22


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``SLICE_BYTES`` of text each, so that results take little memory at once."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(batch):
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def with_text_results(docs: DataFrame, text: str, compute: Callable[..., dict[str, pa.Array]],
                      fields: str, name: str, keep: list[str] | None = None, given: Column | None = None) -> DataFrame:
    """Add one struct column ``name`` that ``compute`` makes from a batch of texts.

    ``fields`` is the struct's schema as DDL.  ``keep`` names the columns to
    carry along (all by default).  ``given`` is passed to ``compute`` as a second
    argument.  Rows are neither joined nor shuffled, so null or repeated ids are
    no special case.
    """
    keep = docs.columns if keep is None else keep
    struct = StructType.fromDDL(fields)
    names = struct.fieldNames()
    schema = StructType([*[docs.schema[c] for c in keep], StructField(name, struct)])
    inputs = [F.col(f"`{text}`").cast("string").alias(unused_name(docs, "_text"))]
    if given is not None:
        inputs.append(given.alias(unused_name(docs, "_given")))
    picked = docs.select(*[F.col(f"`{c}`") for c in keep], *inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, len(keep)):
                found = compute(*part.columns[len(keep) :])
                made = pa.StructArray.from_arrays([found[c] for c in names], names)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], made], [*keep, name])

    return picked.mapInArrow(run, schema)


def with_small_results(docs: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, pa.Array]],
                       fields: str, name: str, keep: list[str] | None = None) -> DataFrame:
    """Like ``with_text_results``, for results much smaller than the texts: these are made for a whole batch at
    once.  Only the texts go to Python, and no column comes back from there but the new one."""
    keep = docs.columns if keep is None else keep
    names = StructType.fromDDL(fields).fieldNames()

    def run(texts: pa.Array) -> pa.Array:
        parts = [compute(part.column(0)) for part in _slices(pa.record_batch([texts], ["text"]), 0)] or [compute(texts)]
        return pa.StructArray.from_arrays([pa.concat_arrays([found[c] for found in parts]) for c in names], names)

    # taken as not deterministic, so that Spark never computes it again for a filter
    found = F.arrow_udf(run, fields).asNondeterministic()(F.col(f"`{text}`").cast("string"))
    return docs.select(*[F.col(f"`{c}`") for c in keep], found.alias(name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: the plan
    before it is not run again, and a lost executor loses none of it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
