"""Score word lists against labelled texts.

Check files carry their own lists, so the lists are data, not configuration: each list is tested
against its file's texts with native higher-order functions over columns (``exists`` over the
lowercased words, ``contains`` on the lowercased text). Nothing is collected to the driver, and
work spreads over files. Each text is lowercased once per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.sources.checks import list_is_valid, text_length


def _prepared(configs: DataFrame) -> DataFrame:
    """Per file: loadable lists with lowercased words, and samples with lowercased text."""
    samples = F.transform(
        F.coalesce(F.col("sample_texts"), F.array().cast(
            "array<struct<name:string,text:string,should_block:boolean>>")),
        lambda s: F.struct(
            s["name"].alias("name"),
            F.lower(s["text"]).alias("lt"),
            text_length(s["text"]).alias("length"),
            F.coalesce(s["should_block"], F.lit(False)).alias("expected"),
        ))
    return configs.select("config_file", "deny_word_lists", samples.alias("samples"))


def _lists(configs: DataFrame) -> DataFrame:
    prepared = _prepared(configs)
    exploded = prepared.select("config_file", "samples",
                               F.posexplode("deny_word_lists").alias("list_index", "l"))
    return (exploded.where(list_is_valid(F.col("l")))
            .select("config_file", F.col("list_index").cast("int").alias("list_index"),
                    F.col("l.name").alias("list_name"),
                    F.array_distinct(F.transform("l.words", lambda w: F.lower(w))).alias("terms"),
                    "samples"))


def _actual(lt: Column, terms: Column) -> Column:
    return F.coalesce(F.exists(terms, lambda t: lt.contains(t)), F.lit(False))


def pair_results(configs: DataFrame) -> DataFrame:
    """One row per file, loadable list and sample: expected, actual and whether they agree."""
    pairs = _lists(configs).select(
        "config_file", "list_index", "list_name", "terms",
        F.posexplode("samples").alias("sample_index", "s"))
    actual = _actual(F.col("s.lt"), F.col("terms"))
    return pairs.select(
        "config_file", "list_index", "list_name",
        F.col("sample_index").cast("int").alias("sample_index"),
        F.col("s.name").alias("sample_name"),
        F.col("s.length").alias("sample_text_length"),
        F.col("s.expected").alias("expected_block"),
        actual.alias("actual_blocked"),
        (actual == F.col("s.expected")).alias("matches_expected"),
    )


def per_list_counts(configs: DataFrame) -> DataFrame:
    """Per file and loadable list: samples, mismatches and the confusion counts tp/fp/fn/tn.

    Computed per list row over its file's samples array, so lists without samples still appear.
    """
    judged = _lists(configs).select(
        "config_file", "list_index", "list_name",
        F.transform("samples", lambda s: F.struct(
            s["expected"].alias("e"), _actual(s["lt"], F.col("terms")).alias("a"))).alias("j"))

    def count(pred) -> Column:
        return F.size(F.filter("j", pred)).cast("bigint")

    return judged.select(
        "config_file", "list_index", "list_name",
        F.size("j").cast("bigint").alias("samples"),
        count(lambda x: x["a"] != x["e"]).alias("mismatches"),
        count(lambda x: x["a"] & x["e"]).alias("tp"),
        count(lambda x: x["a"] & ~x["e"]).alias("fp"),
        count(lambda x: ~x["a"] & x["e"]).alias("fn"),
        count(lambda x: ~x["a"] & ~x["e"]).alias("tn"),
    )


class MismatchError(AssertionError):
    """Raised in check mode when some list disagrees with some label."""


def assert_no_mismatches(counts: DataFrame) -> None:
    """Fail naming every file and list with a mismatch, one short entry each."""
    bad = (counts.where(F.col("mismatches") > 0)
           .select("config_file", "list_index", "list_name", "mismatches")
           .orderBy("config_file", "list_index"))
    rows = bad.collect()
    if rows:
        listed = "; ".join(f"{r['config_file']} list {r['list_index']} ({r['list_name']}): "
                           f"{r['mismatches']} mismatches" for r in rows)
        raise MismatchError(f"{len(rows)} list(s) disagree with their labels: {listed}")


def validation(configs: DataFrame) -> DataFrame:
    """Per file: lists, unloadable lists, samples, missing labels, repeated names, empty texts."""
    lists = F.coalesce(F.col("deny_word_lists"),
                       F.array().cast("array<struct<name:string,words:array<string>>>"))
    samples = F.coalesce(F.col("sample_texts"), F.array().cast(
        "array<struct<name:string,text:string,should_block:boolean>>"))
    names = F.transform(F.filter(samples, lambda s: s["name"].isNotNull()), lambda s: s["name"])
    repeated = F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1))
    out = configs.select(
        "config_file",
        F.size(lists).cast("bigint").alias("lists"),
        F.size(F.filter(lists, lambda l: ~list_is_valid(l))).cast("bigint").alias("invalid_lists"),
        F.size(samples).cast("bigint").alias("samples"),
        F.size(F.filter(samples, lambda s: s.isNull() | s["should_block"].isNull()))
        .cast("bigint").alias("null_labels"),
        F.size(repeated).cast("bigint").alias("repeated_names"),
        F.size(F.filter(samples, lambda s: s.isNull() | s["text"].isNull() | (s["text"] == "")))
        .cast("bigint").alias("empty_texts"),
    )
    return out.withColumn("valid", (F.col("invalid_lists") == 0) & (F.col("empty_texts") == 0))


def profile(configs: DataFrame) -> DataFrame:
    """Per file: words before deduplication, list-by-text combinations, text length range and
    floored mean (lengths in code points, a null text counting as 0)."""
    lists = F.coalesce(F.col("deny_word_lists"),
                       F.array().cast("array<struct<name:string,words:array<string>>>"))
    samples = F.coalesce(F.col("sample_texts"), F.array().cast(
        "array<struct<name:string,text:string,should_block:boolean>>"))
    lengths = F.transform(samples, lambda s: text_length(s["text"]))
    n = F.size(samples)
    total = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    word_count = F.aggregate(lists, F.lit(0).cast("bigint"),
                             lambda acc, l: acc + F.size(F.coalesce(l["words"], F.array().cast("array<string>"))))
    return configs.select(
        "config_file",
        word_count.alias("word_count"),
        (F.size(lists) * n).cast("bigint").alias("combinations"),
        F.when(n > 0, F.array_min(lengths)).cast("int").alias("min_length"),
        F.when(n > 0, F.array_max(lengths)).cast("int").alias("max_length"),
        F.when(n > 0, F.floor(total / n)).cast("bigint").alias("mean_length"),
    )
