"""Line-first quality rules: drop bad lines, then reject documents that lose too much of their text.

Everything here is a DataFrame expression, so the work stays in one map-side stage without a shuffle.
A null text counts as an empty one: it has no words and is rejected. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document is rejected when more than this share of its characters stood in removed lines.
MAX_LOST_PERCENT = 50

#: Phrases of page furniture; a line of at most 200 characters that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "we use cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "sign in", "log in", "subscribe to our", "click here", "read more",
    "share this", "skip to content", "back to top",
)
#: Characters between the entries of a menu; a menu line has three or more and at most 40 characters an entry.
SEPARATORS = r"[|»›•·]"
SENTENCE_MARK = r"[.!?…;:。！？]"
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text",
            "lost_chars", "kept")


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def bad_line(line: Column) -> Column:
    """True for a line that fails a punctuation, navigation or boilerplate rule.

    Punctuation: more than one symbol in twenty characters, over 300 characters without any sentence mark, or at
    least 20 characters in capitals only. Navigation: a row of short entries between separators.
    """
    size = F.length(line)
    punctuation = ((_count(line, SYMBOLS) * 20 > size)
                   | ((size > 300) & ~line.rlike(SENTENCE_MARK))
                   | ((size >= 20) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")))
    boilerplate = (size <= 200) & line.rlike(r"(?i)\b(?:" + "|".join(BOILERPLATE) + r")\b")
    separators = _count(line, SEPARATORS)
    navigation = (separators >= 3) & (size <= 40 * (separators + 1))
    return punctuation | navigation | boilerplate


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``windows`` holds one hash per start."""
    def covered(s: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        starts = F.array_sort(F.transform(F.filter(s, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["i"]))
        ends = F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n"),
                                  (i + WINDOW_WORDS).alias("end")))
        return ends["n"]

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.get(F.transform(F.array(ordered), covered), F.lit(0)))


def assess(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures, the text left after line cleaning and the verdict.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``clean_text``, ``lost_chars``, ``kept``. Existing columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    own = [c for c in docs.columns if c not in MEASURES]
    base = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("own"), F.struct(
        F.array_remove(F.split(whole, WORD_GAP), "").alias("words"), F.split(whole, "\n").alias("lines"),
        _count(whole, SYMBOLS).alias("symbols")).alias("_q"))
    words, lines = F.col("_q.words"), F.col("_q.lines")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    step = base.select("*", F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_full"), hashes.alias("_h"))
    last = F.size("_h") - (WINDOW_WORDS - 1)
    windows = F.when(last > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(1)) - 1),
        lambda i: F.xxhash64(*[F.get(F.col("_h"), i + k) for k in range(WINDOW_WORDS)])))
    step = step.select("*", F.coalesce(windows, F.array().cast("array<bigint>")).alias("_w"),
                       F.filter("_full", lambda x: ~bad_line(x)).alias("_good"))
    full_size = F.length(F.concat_ws("", "_full"))
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        F.col("_q.symbols").cast("long").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_w")).cast("long").alias("n_repeat_words"),
        F.when(F.size("_good") == F.size("_full"), F.coalesce(F.col(f"own.`{text}`"), F.lit("")))
        .otherwise(F.concat_ws("\n", "_good")).alias("clean_text"),
        (full_size - F.length(F.concat_ws("", "_good"))).cast("long").alias("lost_chars"), full_size.alias("_all"))
    # A generated row keeps filters on the measures above this step; pushed below it they would compute them per word.
    step = step.select("own", F.inline(F.array(measures)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (step.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.col("lost_chars") <= MAX_LOST_PERCENT * F.col("_all")))
            .select("own.*", *MEASURES))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document."""
    return assess(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_chars")
