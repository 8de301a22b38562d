"""Match rules on hand-made rows, under both matching strategies."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

import model
from textgate.functions.match import InvalidTermsError, Matcher, WordList, any_match
from textgate.functions.strings import column_strings, string_leaves

STRATEGIES = ["native", "automaton"]

# Each case: terms, text, blocked ignoring case, blocked with exact case.
TEXT_CASES = [
    (["danger"], "ok DANGER", True, False),
    (["a.c"], "a.c", True, True),
    (["a.c"], "abc", False, False),
    (["straße"], "STRASSE", False, False),
    (["secret"], "ſecret", False, False),
    (["i"], "İ", True, False),
    (["οδοσ"], "ΟΔΟΣ", False, False),
    (["ΟΔΟΣ"], "ΟΔΟΣΑ", False, True),
    (["é"], "é", False, False),
    (["top secret"], "top\nsecret", False, False),
    (["a"], "", False, False),
    (["a"], None, False, False),
    ([], "a", False, False),
    (["ASDF", "JKL"], "111  asdf  222", True, False),
    (["ASDF", "JKL"], "111 222", False, False),
    (["malware", "danger", "secret"], "DaNgErOuS", True, False),
    (["malware", "danger", "secret"], "mALWARE", True, False),
    (["malware", "danger", "secret"], "safe content", False, False),
    (["c++", "\\d+", "(beta)"], "use C++ and (BETA) 42", True, False),
]


def _text_df(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id int, text string")


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize("case_sensitive", [False, True])
def test_text_cases(spark, strategy, case_sensitive):
    for terms, text, fold_hit, exact_hit in TEXT_CASES:
        wl = WordList.of("l", terms, case_sensitive=case_sensitive)
        m = Matcher(spark, [wl], strategy=strategy)
        got = _text_df(spark, [text]).select(m.hit(F.array("text")).alias("b")).collect()[0]["b"]
        want = exact_hit if case_sensitive else fold_hit
        assert got is want, (terms, text, case_sensitive, strategy)


def test_invalid_terms_rejected():
    for bad in (["ok", ""], ["ok", None]):
        with pytest.raises(InvalidTermsError, match="Invalid patterns"):
            WordList.of("l", bad)


def test_duplicates_after_lowercasing_collapse():
    wl = WordList.of("l", ["KEYLOG", "Keylog", "keylog", "  doxx", "doxx"])
    assert wl.terms == ("keylog", "  doxx", "doxx")


STRUCT = T.StructType([
    T.StructField("a", T.StructType([
        T.StructField("b", T.ArrayType(T.StructType([T.StructField("c", T.StringType())]))),
    ])),
    T.StructField("xs", T.ArrayType(T.StringType())),
    T.StructField("m", T.MapType(T.StringType(), T.StringType())),
    T.StructField("n", T.IntegerType()),
    T.StructField("top", T.StringType()),
])

# Each case: row, flat hit, deep hit for the term 'danger'.
STRUCT_CASES = [
    (({"b": [{"c": "danger"}]}, None, None, 1, None), False, True),
    ((None, ["danger"], None, None, None), False, True),
    ((None, None, {"danger": "ok"}, None, None), False, False),
    ((None, None, {"a": "dan", "b": "ger"}, None, None), False, False),
    ((None, [None, "x", "DANGER"], None, None, "clean"), False, True),
    ((None, None, None, 7, "Danger zone"), True, True),
    (({"b": None}, None, {"k": None}, None, None), False, False),
    ((None, None, None, None, None), False, False),
]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_struct_cases(spark, strategy):
    df = spark.createDataFrame([r for r, _, _ in STRUCT_CASES], STRUCT)
    m = Matcher(spark, [WordList.of("l", ["danger"])], strategy=strategy)
    col = F.struct(*[F.col(f.name) for f in STRUCT.fields])
    got = df.select(m.hit(string_leaves(col, STRUCT, deep=False)).alias("flat"),
                    m.hit(string_leaves(col, STRUCT, deep=True)).alias("deep")).collect()
    for (row, flat, deep), g in zip(STRUCT_CASES, got):
        assert (g["flat"], g["deep"]) == (flat, deep), row


def test_variant_columns_are_scanned_whole(spark):
    rows = ['{"danger": 1, "a": [{"b": "x Danger"}]}', '{"danger": 1, "a": [7, true, null]}', '"danger"', None]
    df = _text_df(spark, rows).select("id", F.parse_json("text").alias("v"))
    m = Matcher(spark, [WordList.of("l", ["danger", "7", "true"])])
    for deep in (True, False):
        got = df.orderBy("id").select(m.hit(column_strings(df, ["v"], deep=deep)).alias("b")).collect()
        assert [r["b"] for r in got] == [True, False, True, False]


def test_numbers_never_match(spark):
    df = spark.createDataFrame([(512, True)], "n int, f boolean")
    s = string_leaves(F.struct("n", "f"), df.schema, deep=True)
    assert df.select(any_match(s, ["512", "true"]).alias("b")).collect()[0]["b"] is False


_alphabet = st.sampled_from(list("abAB zΣσςİiß.") + ["́", "\x00", "\x01"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=st.lists(st.text(_alphabet, min_size=1, max_size=3), max_size=6),
       texts=st.lists(st.one_of(st.none(), st.text(_alphabet, max_size=12)), min_size=1, max_size=8),
       case_sensitive=st.booleans())
def test_strategies_agree_with_model(spark, terms, texts, case_sensitive):
    wl = WordList.of("l", terms, case_sensitive=case_sensitive)
    df = _text_df(spark, texts)
    got = {}
    for strategy in STRATEGIES:
        m = Matcher(spark, [wl], strategy=strategy)
        got[strategy] = [r["b"] for r in df.orderBy("id").select(m.hit(F.array("text")).alias("b")).collect()]
    spark_terms = list(wl.terms) if case_sensitive else [
        r[0] for r in spark.createDataFrame([(t,) for t in terms] or [("x",)], "t string")
        .select(F.lower("t")).collect()][: len(terms)]
    want = [model.hits([t], spark_terms, case_sensitive) for t in texts]
    assert got["native"] == got["automaton"] == want


def test_multi_list_automaton_matches_native(spark):
    lists = [WordList.of("a", ["foo", "bar"]), WordList.of("b", ["BAR", "baz"]),
             WordList.of("c", ["Qux"], case_sensitive=True), WordList.of("empty", [])]
    df = _text_df(spark, ["xx FOO", "bar", "qux", "Qux baz", None, ""])
    res = {}
    for strategy in STRATEGIES:
        hits = Matcher(spark, lists, strategy=strategy).hits(F.array("text"))
        res[strategy] = [tuple(r) for r in df.orderBy("id").select(*[c.alias(n) for n, c in hits.items()]).collect()]
    assert res["native"] == res["automaton"]
    assert res["native"][0] == (True, False, False, False)
    assert res["native"][3] == (False, True, True, False)


def test_variant_values_other_than_strings_are_skipped(spark):
    rows = spark.sql("""SELECT to_variant_object(named_struct('d', date'2020-01-02', 'b', x'616263', 'f', double('Infinity'),
        's', 'kept', 'l', array(named_struct('t', timestamp'2020-01-02 00:00:00', 's', 'too')))) AS v""")
    rows = rows.selectExpr("v", "array(v) AS vs")
    for name, want in (("v", {"kept", "too"}), ("vs", {"kept", "too"})):
        assert set(rows.select(column_strings(rows, [name])).first()[0]) == want
