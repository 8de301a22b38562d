"""Document lengths in flat token files, found by scanning for the id that ends a document.

A file is a run of little-endian 16-bit ids without an index. It is scanned in blocks; a window over the blocks'
summaries carries the last end before each block forward, so that documents across block borders get their full length.
Tokens after the last end of a file are a document that is not ended. An empty file has no documents; a last odd byte
is no id and is not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 20


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``; each must be below ``spark.sql.sources.binaryFile.maxLength`` (2 GB)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def document_lengths(files: DataFrame, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``path, document, start, n_tokens, ended`` for each document in ``files`` (``path``, ``content``).

    ``document`` numbers a file's documents from 0; ``start`` and ``n_tokens`` count ids, the end id left out.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                ids = np.frombuffer(content or b"", "<u2", count=len(content or b"") // 2)
                for block, start in enumerate(range(0, len(ids), block_ids)):
                    ends = np.flatnonzero(ids[start: start + block_ids] == end_id) + start
                    yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends], "ids": [len(ids)],
                                        "last": [start + block_ids >= len(ids)]})

    blocks = files.mapInPandas(scan, "path string, block int, ends array<long>, ids long, last boolean")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "path", "ends", "ids", "last", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("first"))
    final = F.coalesce(F.array_max("ends"), F.col("previous"))
    whole = carried.withColumn("ends", F.when(F.col("last") & (final < F.col("ids") - 1),
                                              F.concat("ends", F.array("ids"))).otherwise(F.col("ends")))
    starts = F.concat(F.array(F.col("previous") + 1), F.transform("ends", lambda x: x + 1))
    return whole.select("path", "first", "ids", starts.alias("starts"), F.posexplode("ends").alias("i", "end")).select(
        "path", (F.col("first") + F.col("i")).alias("document"), F.get("starts", "i").alias("start"),
        (F.col("end") - F.get("starts", "i")).alias("n_tokens"), (F.col("end") < F.col("ids")).alias("ended"))
