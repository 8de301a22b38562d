"""Labelled check files: lists of words and sample texts with the verdict each should get.

Sample and list names repeat, even within a file, so rows are keyed by file and 0-based
position, never by name. A missing ``should_block`` label means the text should pass. A list
whose words are null or hold a null or empty word cannot load: it is reported and yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.sources.tables import read_table


def read_check_configs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "check_configs")


def text_length(text: Column) -> Column:
    """Length in Unicode code points; a null text has length 0."""
    return F.coalesce(F.length(text), F.lit(0)).cast("int")


def list_is_valid(lst: Column) -> Column:
    """A list loads when it and its words are non-null and no word is null or empty."""
    return (lst.isNotNull() & lst["words"].isNotNull()
            & ~F.coalesce(F.exists(lst["words"], lambda w: w.isNull() | (w == "")), F.lit(False)))


def samples(configs: DataFrame) -> DataFrame:
    """One row per file and position in sample_texts."""
    s = configs.select("config_file", F.posexplode("sample_texts").alias("sample_index", "s"))
    return s.select(
        "config_file",
        F.col("sample_index").cast("int").alias("sample_index"),
        F.col("s.name").alias("sample_name"),
        F.col("s.text").alias("text"),
        F.coalesce(F.col("s.should_block"), F.lit(False)).alias("should_block"),
        text_length(F.col("s.text")).alias("text_length"),
    )


def lists(configs: DataFrame) -> DataFrame:
    """One row per file and position in deny_word_lists, with a validity flag."""
    exploded = configs.select("config_file", F.posexplode("deny_word_lists").alias("list_index", "l"))
    return exploded.select(
        "config_file",
        F.col("list_index").cast("int").alias("list_index"),
        F.col("l.name").alias("list_name"),
        F.col("l.words").alias("words"),
        list_is_valid(F.col("l")).alias("valid"),
    )


def refused_lists(configs: DataFrame) -> DataFrame:
    """Lists that cannot load, with the reason."""
    return (lists(configs).where(~F.col("valid"))
            .select("config_file", "list_index", "list_name",
                    F.lit("Invalid patterns: the word list is null or holds a null or empty word")
                    .alias("reason")))


def terms(configs: DataFrame) -> DataFrame:
    """One row per file, list position and distinct lowercased word of a loadable list."""
    words = (lists(configs).where(F.col("valid"))
             .select("config_file", "list_index", "list_name",
                     F.posexplode("words").alias("term_pos", "word")))
    return (words.withColumn("term", F.lower("word"))
            .groupBy("config_file", "list_index", "term")
            .agg(F.first("list_name").alias("list_name"),
                 F.min("term_pos").cast("int").alias("term_pos"))
            .select("config_file", "list_index", "list_name", "term", "term_pos"))
