"""Turn payload columns into one ``array<string>`` of the strings a screen must test.

Matching is defined on individual strings: each string is tested alone, so a term never spans
two fields or two list elements. These helpers collect those strings as a single array column,
computed by a schema walk at plan time, with no explode and no shuffle:

* strings are taken as they are;
* struct fields, map values (never keys) and array elements are visited recursively when deep;
* a VARIANT is always visited whole, since its shape differs from row to row;
* numbers, booleans, dates, binary and nulls are skipped, never cast to text.

A null branch becomes an empty array before concatenation, so one missing part never hides a
hit in another part.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _nonnull(arr: Column) -> Column:
    return F.coalesce(arr, empty_strings())


def _concat(parts: list[Column]) -> Column:
    if not parts:
        return empty_strings()
    if len(parts) == 1:
        return parts[0]
    return F.concat(*parts)


def string_leaves(col: Column, dtype: T.DataType, deep: bool = True) -> Column:
    """All strings inside ``col`` of type ``dtype``, as a never-null ``array<string>``.

    With ``deep=False`` only strings directly at the top level are kept: the column itself if it
    is a string, the string fields of a struct, or the string values of a map or array.
    """
    if isinstance(dtype, T.StringType):
        return F.array(col)
    if isinstance(dtype, T.VariantType):
        return _nonnull(variant_strings(col))
    if isinstance(dtype, T.StructType):
        parts = []
        for field in dtype.fields:
            child = col.getField(field.name)
            if isinstance(field.dataType, T.StringType):
                parts.append(F.array(child))
            elif _visited(field.dataType, deep):
                parts.append(_nonnull(string_leaves(child, field.dataType, deep=True)))
        return _concat(parts)
    if isinstance(dtype, T.MapType):
        values = F.map_values(col)
        return _nonnull(_collection(values, dtype.valueType, deep))
    if isinstance(dtype, T.ArrayType):
        return _nonnull(_collection(col, dtype.elementType, deep))
    return empty_strings()


#: Types whose values keep their kind as JSON text; others turn into strings there.
_PLAIN_VARIANT = (r"^(?:(?:[a-zA-Z_0-9]++|`[^`]*+`): |OBJECT|ARRAY|STRING|BIGINT|BOOLEAN|VOID|DECIMAL\([0-9,]+\)|[<>, ])*+$")


def _walked(value):
    """The strings of a VARIANT by the type of each value, in order."""
    if value is None:
        return None
    found, left = [], [value.toPython()]
    while left:
        x = left.pop()
        if isinstance(x, str):
            found.append(x)
        elif isinstance(x, (dict, list)):
            left += reversed(list(x.values()) if isinstance(x, dict) else x)
    return found


def variant_strings(col: Column) -> Column:
    """Every string inside a VARIANT, at any depth.

    Values that hold only strings, booleans and finite numbers are read as JSON text. As text, dates, timestamps, binary
    and overflowing numbers would be strings, so values that may hold them are walked one by one."""
    from textgate.functions.json import value_strings

    plain = F.schema_of_variant(col).rlike(_PLAIN_VARIANT)
    return F.when(plain, value_strings(F.to_json(col))).otherwise(
        F.udf(_walked, "array<string>")(F.when(~plain, col)))


def _collection(arr: Column, elem: T.DataType, deep: bool) -> Column:
    if isinstance(elem, T.StringType):
        return arr
    if not _visited(elem, deep):
        return empty_strings()
    if _has_variant(elem):  # its walk can't run inside a transform
        return variant_strings(F.to_variant_object(arr))
    return F.flatten(F.transform(arr, lambda x: _nonnull(string_leaves(x, elem, deep=True))))


def _visited(dtype: T.DataType, deep: bool) -> bool:
    """Whether a nested value of this type is searched for strings."""
    return isinstance(dtype, T.VariantType) or (deep and _has_strings(dtype))


def _has_variant(dtype: T.DataType) -> bool:
    return "variant" in dtype.simpleString()


def _has_strings(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.StringType, T.VariantType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_strings(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return _has_strings(dtype.valueType)
    if isinstance(dtype, T.ArrayType):
        return _has_strings(dtype.elementType)
    return False


def column_strings(df, cols: list[str] | None = None, deep: bool = True) -> Column:
    """Strings of the named columns of ``df`` (all columns when ``cols`` is None), in column order."""
    names = cols if cols is not None else df.columns
    parts = []
    for name in names:
        dtype = df.schema[name].dataType
        if _has_strings(dtype):
            parts.append(string_leaves(F.col(name), dtype, deep=deep))
    return _concat(parts)


# As in the matching module: executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
