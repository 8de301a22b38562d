"""A stored index of past argument texts that finds the ones holding any of many terms without reading all texts again.

Under the root of an index lie

* ``texts``: the lowercase value of every argument, by UTC day and split into parts,
* ``words``: which texts of a day hold each word, a run of characters without white space, sorted by word,
* ``sizes``: how many texts of a day hold each word,
* ``additions``: the names of those that are complete.

A text that holds a term holds, for every word of the term, a word that contains it. A search finds the terms' words inside the
distinct words of the index, which are far fewer than the texts. For each day it looks up the rarest word of each term, and then
reads only the parts of texts that may hold a term. The empty word stands for all texts of a day: it serves terms of white space
alone, and those whose words are so common that no lookup would spare a text.

An addition counts once its name is in ``additions``, so one that was cut short is never searched and can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.operators.delivery import utc_day
from textgate.functions.match import BroadcastLimits
from textgate.operators.term_hits import places, term_hits

#: Parts that the texts of one day are split into; choose more when a day holds more than some 10 GB of text.
PARTS = 16
_WHERE = "batch string, day date"
TEXTS = f"text_id int, request_id bigint, field string, text string, {_WHERE}, part int"
WORDS = f"word string, text_id int, part int, {_WHERE}"
SIZES = f"word string, texts bigint, {_WHERE}"


def words_of(text: Column) -> Column:
    """The distinct runs of characters without white space in ``text``, and the empty word."""
    return F.array_distinct(F.split(F.concat(text, F.lit(" ")), "\\s+"))


def _batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete additions: one for each time that requests were added."""
    try:
        return [r["batch"] for r in spark.read.schema("batch string").parquet(f"{root}/additions").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _stored(spark: SparkSession, root: str, name: str, schema: str, batches: list[str]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("batch").isin(batches))


def add_requests(spark: SparkSession, root: str, requests: DataFrame, parts: int = PARTS) -> None:
    """Add the requests that the index at ``root`` lacks; nothing stored is read again but the ids of the same days.

    ``requests`` has request_id, received_at and args; deliveries of one request are identical."""
    batch = uuid.uuid4().hex
    dated = requests.select("request_id", utc_day(F.col("received_at")).alias("day"), "args")
    if batches := _batches(spark, root):
        known = _stored(spark, root, "texts", TEXTS, batches).select("day", "request_id").distinct()
        dated = dated.join(known, ["day", "request_id"], "left_anti")
    # a text's id only has to narrow the search: texts that share one are both compared with the term
    (dated.select("request_id", "day", F.explode("args").alias("field", "text")).where("text is not null")
     .select(F.hash("request_id", "field").alias("text_id"), "request_id", "field", F.lower("text").alias("text"), "day")
     .withColumn("part", F.pmod("text_id", F.lit(parts)).cast("int"))
     .repartition("day", "part").dropDuplicates(["day", "part", "request_id", "field"])
     .write.partitionBy("day", "part").parquet(f"{root}/texts/batch={batch}"))
    texts = _stored(spark, root, "texts", TEXTS, [batch])
    (texts.select(F.explode(words_of(F.col("text"))).alias("word"), "text_id", "part", "day")
     .repartitionByRange("day", "word", "text_id").sortWithinPartitions("day", "word", "text_id")
     .write.partitionBy("day").parquet(f"{root}/words/batch={batch}"))
    (_stored(spark, root, "words", WORDS, [batch]).groupBy("day", "word").agg(F.count(F.lit(1)).alias("texts"))
     .repartition("day").sortWithinPartitions("day", "word").write.partitionBy("day").parquet(f"{root}/sizes/batch={batch}"))
    spark.range(1).select(F.lit(batch).alias("batch")).write.mode("append").parquet(f"{root}/additions")


def _lookups(sizes: DataFrame, terms: DataFrame, limits: BroadcastLimits | None) -> DataFrame:
    """The words to look up for each day and term: those that contain the term's rarest word."""
    needed = (terms.select("term", words_of(F.col("term")).alias("inner"))
              .select("term", F.size("inner").alias("needed"), F.explode("inner").alias("inner")))
    inner = needed.select(F.col("inner").alias("term")).where("term != ''").distinct()
    holding = (term_hits(sizes.select("word").distinct(), "word", F.array("word"), inner, True, limits)
               .select("word", F.col("term").alias("inner"))
               .unionByName(sizes.sparkSession.range(1).select(F.lit("").alias("word"), F.lit("").alias("inner"))))
    found = sizes.join(holding, "word")
    rarest = (found.groupBy("batch", "day", "inner").agg(F.sum("texts").alias("texts")).join(needed, "inner")
              .groupBy("batch", "day", "term", "needed")
              .agg(F.count(F.lit(1)).alias("found"), F.min_by("inner", F.struct("texts", "inner")).alias("inner"))
              .where("found = needed"))
    return found.join(rarest, ["batch", "day", "inner"]).select("batch", "day", "word", "term")


def search(spark: SparkSession, root: str, terms: DataFrame, scratch: str, limits: BroadcastLimits | None = None) -> DataFrame:
    """One row per request, argument and term that it holds: request_id, day, field, term, occurrences.

    ``terms`` has a column term in Unicode lowercase. ``scratch`` is an unused folder for the texts to look at."""
    batches, terms = _batches(spark, root), terms.select("term").distinct()
    _lookups(_stored(spark, root, "sizes", SIZES, batches), terms, limits).write.parquet(f"{scratch}/lookups")
    lookups = spark.read.parquet(f"{scratch}/lookups")  # of a known size, so that few of them are sent to the words
    (_stored(spark, root, "words", WORDS, batches).join(lookups, ["batch", "day", "word"])
     .select("batch", "day", "part", "text_id", "term").distinct().write.parquet(f"{scratch}/texts"))
    candidates = spark.read.parquet(f"{scratch}/texts")
    folder = F.concat_ws("/", "batch", "day", "part")
    # at most as many names as the index has folders, which a scan lists in any case
    folders = [r["folder"] for r in candidates.select(folder.alias("folder")).distinct().collect()]
    texts = _stored(spark, root, "texts", TEXTS, batches).where(folder.isin(folders))
    return (texts.join(candidates, ["batch", "day", "part", "text_id"]).where(F.col("text").contains(F.col("term")))
            .select("request_id", "day", "field", "term", places(F.col("text"), F.col("term")).alias("occurrences")))
