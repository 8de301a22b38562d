"""Exact duplicates in a stream of documents, found with keyed state that never expires.

1. Every document that arrives becomes a fingerprint: its id, length, place (file and row) and the digest of its text without
   white space. Fingerprints are appended to a table, so no text is read again to find duplicates.
2. A second stream keeps one entry for each digest in RocksDB: how many documents have it, and the id and place of the one that
   stays. Entries never expire, so a copy is found however late it arrives, and state larger than memory lies on disk.
3. Where several documents share a digest, their whole texts are compared. A task combines equal texts before anything is
   shuffled, so a group that holds a third of all documents sends one row a task. Different texts under one digest are
   told apart by the texts themselves.

Both streams keep a checkpoint. A run that continues in the folder of an earlier one reads only the files that are new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm.tables import saved
from textgate.session import fresh_dir
from textgate.sources.tables import stream_parquet
from textgate.streaming.gate import latest_counts, run, start_appending, start_running_counts, use_rocksdb_state

SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """The text without blanks and the control characters 9 to 13; a null text is an empty one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rank() -> Column:
    """Orders documents with equal texts: the longest original first, then the smallest id, then the first place."""
    return F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "at")


def exact_duplicates(spark: SparkSession, path: str, run_dir: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each document in the Parquet file or folder ``path`` (``doc_id``, ``text``), in no order.

    Columns: ``doc_id``, ``keep_id`` (the document that stays), ``group_size``, ``kept``, ``digest``, and ``keep_file`` and
    ``keep_row``, the place of the text that stays. Of equal texts the one with the most characters stays, then the one with
    the smallest id; of whole repeated rows the first. Null texts equal empty ones. ``run_dir`` continues an earlier run.
    """
    use_rocksdb_state(spark)
    root = run_dir or fresh_dir(spark, "exact-duplicates")
    where = F.col("_metadata")
    docs = stream_parquet(spark, path, spark.read.parquet(path).select("doc_id", "text").schema)
    prints = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                         where["file_path"].alias("file"), where["row_index"].alias("at"),
                         digest(squeezed(F.col("text"))).alias("digest"))
    run(start_appending(prints, f"{root}/fingerprints", f"{root}/fingerprints-checkpoint"))
    arrived = stream_parquet(spark, f"{root}/fingerprints", prints.schema)
    state = arrived.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.min(_rank()).alias("keep"))
    run(start_running_counts(state, f"{root}/classes", f"{root}/classes-checkpoint"))

    classes = saved(latest_counts(spark, f"{root}/classes", ["digest"]), "digests")
    found = spark.read.schema(prints.schema).parquet(f"{root}/fingerprints").join(classes, "digest")
    several = classes.where("group_size > 1").select("digest")
    texts = (spark.read.parquet(path).select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                                             where["file_path"].alias("file"), where["row_index"].alias("at"),
                                             squeezed(F.col("text")).alias("text"))
             .withColumn("digest", digest(F.col("text"))).join(several, "digest"))
    distinct = texts.select("digest", "text").distinct().groupBy("digest").count().where("count > 1").select("digest")
    clashes = saved(distinct, "clashes")
    if not clashes.isEmpty():
        clashing = texts.join(clashes, "digest")
        apart = clashing.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("group_size"), F.min(_rank()).alias("keep"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            clashing.join(apart, ["digest", "text"]).drop("text"))
    kept = (F.col("file") == F.col("keep.file")) & (F.col("at") == F.col("keep.at"))
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "digest",
                        F.col("keep.file").alias("keep_file"), F.col("keep.at").alias("keep_row"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for every document, with the digest of its text without white space."""
    return exact_duplicates(spark, f"{base}/documents.parquet").withColumnRenamed("digest", "text_sha256")
