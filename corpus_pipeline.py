"""Prepares the documents table for training: from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.llm.bpe import add_token_ids, read_vocabulary
from hailstat.llm.decontamination import drop_leaked
from hailstat.llm.identifiers import mask_identifiers
from hailstat.llm.jaccard_join import keep_one_of_each
from hailstat.llm.quality_rules import keep_good
from hailstat.llm.text_columns import stored, unused_name


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word n-grams are alike by 80 per cent or more."""
    return keep_one_of_each(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark table."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace identifiers by their kind and count the characters anew."""
    masked = mask_identifiers(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the text by its token ids and the text that these decode to: the columns ``token_ids`` and
    ``decoded``, with underscores in front if documents already have columns of these names."""
    name = unused_name(docs, "tokens")
    rest = [c for c in docs.columns if c != "text"]
    encoded = add_token_ids(docs, read_vocabulary(), name=name, keep=rest)
    return encoded.select(*[F.col(f"`{c}`") for c in rest], F.col(name)["ids"].alias(unused_name(docs, "token_ids")),
                          F.col(name)["decoded"].alias(unused_name(docs, "decoded")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
