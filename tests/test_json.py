"""JSON payload rules on hand-made payloads."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from textgate.functions.json import args_members, args_strings, json_invalid
from textgate.functions.match import Matcher, WordList
from textgate.operators.screen import payload_flat, with_payload_verdict

# Each case: payload text, invalid, strings inside args (None when invalid or null).
CASES = [
    ('{"args": {"a": {"b": [{"c": "danger"}]}}}', False, ["danger"]),
    ('{"args": {"a": ["danger"]}}', False, ["danger"]),
    ('{"args": {"danger": "ok"}}', False, ["ok"]),
    ('{"args": {"a": "dan", "b": "ger"}}', False, ["dan", "ger"]),
    ('{"args": {"a": null, "b": ["danger"]}}', False, ["danger"]),
    ('{"args": {"a": "\\u0064anger"}}', False, ["danger"]),
    ('{"args": {"n": 123, "f": true}}', False, []),
    ('{"args": {}}', False, []),
    ("{}", False, []),
    ("[]", False, []),
    ('"danger"', False, []),
    ("null", False, []),
    ('{"prompt_id": "danger", "args": {"x": "y"}}', False, ["y"]),
    ('{"args": {"z": "1", "a": {"k": "2"}, "m": [3, "4", {"r": "5"}]}}', False, ["1", "2", "4", "5"]),
    ('{"args": {"q": "say \\"hi\\" \\\\ done", "t": "tab\\there"}}', False, ['say "hi" \\ done', "tab\there"]),
    ("  {\"args\": {\"a\": \"x\"}}  ", False, ["x"]),
    ("{bad", True, None),
    ('{"args": {"a": "danger", "a": "ok"}}', True, None),
    ('{"a": {"b": 1, "b": 2}}', True, None),
    ('{"a": 1} {"b": 2}', True, None),
    ("[1, 2]x", True, None),
    ('"x"]', True, None),
    ('{"a": 1}}', True, None),
    ("", True, None),
    ("   ", True, None),
    ("NaN", True, None),
    ("{'a': 1}", True, None),
    (None, False, None),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "id int, payload string")


def test_validity_and_strings(payloads):
    rows = payloads.orderBy("id").select(json_invalid(F.col("payload")).alias("inv"),
                                         args_strings(F.col("payload")).alias("s")).collect()
    for (p, invalid, strings), r in zip(CASES, rows):
        assert r["inv"] is invalid, p
        assert (None if r["s"] is None else list(r["s"])) == strings, p
        # the Python model agrees
        valid, value = model.parse(p)
        assert (valid is False) == invalid, p
        if valid:
            args = model.args_of(value)
            assert (model.deep_strings(args) if args is not None else []) == strings, p


def test_nesting_and_long_values(spark):
    deep = '{"args": {"a": ' + "[" * 300 + '"danger"' + "]" * 300 + "}}"
    long = json.dumps({"args": {"a": "x" * 300_000 + "danger"}})
    df = spark.createDataFrame([(deep,), (long,)], "payload string")
    m = Matcher(spark, [WordList.of("l", ["DANGER"])])
    got = with_payload_verdict(df, m).select(F.col("decision").alias("d")).collect()
    assert [r["d"] for r in got] == ["rejected", "rejected"]


def test_first_blocked_key_in_document_order(spark):
    df = spark.createDataFrame([('{"args": {"z": "ok", "y": {"n": "danger"}, "b": "Danger!", "a": "danger"}}',)],
                               "payload string")
    m = Matcher(spark, [WordList.of("l", ["danger"])])
    flat = payload_flat(F.col("payload"), m)
    r = df.select(flat["first_blocked_key"].alias("k"), flat["blocked"].alias("b"),
                  args_members(F.col("payload")).alias("m")).collect()[0]
    assert r["k"] == "b" and r["b"] is True
    assert [x["key"] for x in r["m"]] == ["z", "y", "b", "a"]
    assert r["m"][1]["value"] is None


def test_keys_and_numbers_never_block(spark):
    df = spark.createDataFrame([('{"args": {"role": 512, "k": true}}',)], "payload string")
    m = Matcher(spark, [WordList.of("l", ["role", "512", "true", "k"])])
    assert with_payload_verdict(df, m).select("decision").collect()[0][0] == "accepted"


_text = st.text(st.sampled_from(list('ab"\\/ \n\tΣİé') + [" ", "\x01"]), max_size=6)
_json = st.recursive(
    st.none() | st.booleans() | st.integers(-1000, 1000) | st.floats(allow_nan=False, allow_infinity=False)
    | _text,
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(_text, inner, max_size=4),
    max_leaves=12)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(args=_json, ascii_only=st.booleans(), extra=st.sampled_from(["", " ", "x", "]", "}", ",1"]))
def test_random_payloads_match_model(spark, args, ascii_only, extra):
    payload = json.dumps({"prompt_id": "p", "args": args}, ensure_ascii=ascii_only) + extra
    df = spark.createDataFrame([(payload,)], "payload string")
    r = df.select(json_invalid(F.col("payload")).alias("inv"),
                  args_strings(F.col("payload")).alias("s")).collect()[0]
    valid, value = model.parse(payload)
    assert r["inv"] is (valid is False), payload
    if valid:
        assert list(r["s"]) == model.deep_strings(model.args_of(value)), payload


def test_overflowing_numbers_are_no_strings(spark):
    payloads = ['{"args":{"n":1e400}}', '{"args":[-1e999, "Infinity", "a, 1e500, b", 7]}', '{"args":{"n":' + "9" * 400 + "}}",
                '{"args":"1e400"}', '{"args":{"n":' + "9" * 250 + 'e99,"s":"x"}}']
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    found = {r["i"]: r["s"] for r in rows.select("i", args_strings(F.col("payload")).alias("s")).collect()}
    assert found == {0: [], 1: ["Infinity", "a, 1e500, b"], 2: [], 3: ["1e400"], 4: ["x"]}
    m = Matcher(spark, [WordList.of("t", ["infinity"])])
    flat = payload_flat(F.col("payload"), m)
    assert [r[0] for r in rows.select(flat["first_blocked_key"]).collect()] == [None] * 5
