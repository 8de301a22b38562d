"""String values of raw JSON payloads, without ever searching the JSON text itself.

Searching the raw text would match keys and numbers and miss escaped spellings such as
``\\u0064anger``. These helpers parse first and keep only decoded string values:

* ``json_valid``: the text is exactly one JSON value (surrounding blanks allowed) in which no object
  repeats a key. ``try_parse_json`` rejects malformed text and repeated keys but stops after the
  first value, so two wrapped re-parses reject trailing content: ``[p]`` must hold exactly one
  element and ``{"v":p}`` must close where it should. Each wrapper catches the trailing brackets
  the other one misses.
* ``args_strings``: every string value inside the top-level member ``args``, at any depth, in
  document order. ``get_json_object`` returns ``args`` re-serialised in document order with
  canonical escapes; its string tokens that are not keys are then decoded with ``from_json``.
* ``value_strings``: the same for the whole value.
* ``args_members``: the top-level members of an ``args`` object in document order, with the string
  value of those members that hold a string (nested values, numbers, booleans and nulls give null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textgate.functions.strings import empty_strings

# A JSON string token, optionally followed by the colon that makes it an object key.
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+":?'
# A number with all that stands between it and the number before: strings are skipped whole.
_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)-?[0-9][0-9.eE+-]*+'


def json_valid(payload: Column) -> Column:
    """True when ``payload`` is one valid JSON value without repeated keys; null for null input."""
    return F.when(
        payload.isNotNull(),
        F.coalesce(
            F.try_parse_json(payload).isNotNull()
            & (F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1)
            & F.json_object_keys(F.concat(F.lit('{"v":'), payload, F.lit("}"))).isNotNull(),
            F.lit(False),
        ),
    )


def json_invalid(payload: Column) -> Column:
    """True for a non-null payload that is not one valid JSON value; never null."""
    return payload.isNotNull() & ~F.coalesce(json_valid(payload), F.lit(False))


def _args_kind(payload: Column) -> Column:
    """'OBJECT', 'ARRAY', 'STRING' or another type name for the top-level member args, else null."""
    args = F.try_variant_get(F.try_parse_json(payload), "$.args", "variant")
    schema = F.schema_of_variant(args)
    return (F.when(schema.startswith("OBJECT"), F.lit("OBJECT"))
            .when(schema.startswith("ARRAY"), F.lit("ARRAY"))
            .otherwise(schema))


def _without_numbers(payload: Column) -> Column:
    """``payload`` with every number set to 0; strings stay as they are.

    A number beyond the range of a double would come back as the string ``Infinity``."""
    return F.regexp_replace(payload, _TO_NUMBER, "$10")


def _decode_string_tokens(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_STRING_TOKEN), 0)
    values = F.filter(tokens, lambda t: ~t.endswith(":"))
    decoded = F.from_json(F.concat(F.lit("["), F.array_join(values, ","), F.lit("]")),
                          "array<string>")
    return F.coalesce(decoded, empty_strings())


def args_strings(payload: Column, checked: bool = True) -> Column:
    """Decoded string values inside the top-level member ``args`` of a valid payload, in document
    order; empty when args is missing or holds no string; null for null or invalid payloads.

    With ``checked=False`` the caller has already established that the payload is valid."""
    kind = _args_kind(payload)
    text = F.get_json_object(_without_numbers(payload), "$.args")
    strings = (F.when(kind.isin("OBJECT", "ARRAY"), _decode_string_tokens(text))
               .when(kind == "STRING", F.array(text))
               .otherwise(empty_strings()))
    return F.when(json_valid(payload), strings) if checked else strings


def value_strings(payload: Column) -> Column:
    """Decoded string values anywhere in a payload known to be valid, whatever its shape (a bare
    string included), in document order."""
    return args_strings(F.concat(F.lit('{"args":'), payload, F.lit("}")), checked=False)


def args_members(payload: Column) -> Column:
    """``array<struct<key:string, value:string>>`` of the members of an ``args`` object, in
    document order; ``value`` is set only for members holding a string. Empty when args is
    missing or not an object; null for null or invalid payloads."""
    kind = _args_kind(payload)
    members = F.from_json(F.get_json_object(_without_numbers(payload), "$.args"), "map<string,variant>")
    entries = F.transform(
        F.map_entries(members),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.when(F.schema_of_variant(e["value"]) == "STRING",
                   F.variant_get(e["value"], "$", "string")).alias("value"),
        ),
    )
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.when(json_valid(payload),
                  F.when(kind == "OBJECT", F.coalesce(entries, empty)).otherwise(empty))
