"""Prepares a corpus for language-model training: quality rules, near-duplicates, repeated passages, packing.

Every stage takes and returns a table of documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), except the
last one, which returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm import near_duplicates, packing, quality, repeated_passages
from textgate.llm.tables import saved

#: Documents this much alike count as one. Of two that both stay, the next stage cuts what they share out of both.
ALIKE_PERCENT = 80


def _documents(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with the columns of ``like`` and the number of characters counted anew."""
    counted = df.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in like.columns else df
    return counted.select(*[F.col(f"`{c}`") for c in like.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    kept = quality.assess(docs).where("kept")
    return _documents(kept.drop("text").withColumnRenamed("clean_text", "text"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; repeated rows stay once."""
    dropped = near_duplicates.near_duplicates(docs, ALIKE_PERCENT).where("not kept").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    return left.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that other places repeat; those of which nothing is left go."""
    left = repeated_passages.without_repeats(docs)
    return _documents(left.where("n_removed = 0 or n_removed < n_bytes"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return packing.pack(docs, packing.definition_at())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
