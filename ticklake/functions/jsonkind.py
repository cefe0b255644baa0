"""Helpers over parsed JSON (Spark ``VARIANT``) values.

A missing key and a JSON ``null`` are different things for the venue rules:
``try_variant_get(v, path, "variant")`` gives SQL NULL for a missing key and a
variant null for JSON ``null``.  Kinds of scalars come from
``schema_of_variant``, which names the JSON kind (STRING, BIGINT, DOUBLE,
DECIMAL(p,s), BOOLEAN, VOID for null, OBJECT<...>, ARRAY<...>).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Decimal text as a venue may quote a number: optional sign, digits with an
# optional fraction, optional exponent.  No white space, no words.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_json(text: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else, or NULL.

    Spark's parser stops after the first value.  Text behind it breaks either
    the array or the object that the value is put in here.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def field(v: Column, path: str, type_: str = "variant") -> Column:
    """Value at ``path``, cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """JSON kind of a scalar variant; NULL when ``v`` is SQL NULL."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_number_kind(k: Column) -> Column:
    return k.rlike(NUMERIC_KIND)


def finite(x: Column) -> Column:
    """``x`` when it is a finite double, else NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def number_parts(v: Column) -> tuple[Column, Column, Column]:
    """(kind, text, double) of a variant, to stage :func:`number_from` in a later projection."""
    return kind(v), F.try_variant_get(v, "$", "string"), F.try_variant_get(v, "$", "double")


def number_from(k: Column, text: Column, as_double: Column) -> Column:
    """:func:`number` from the parts given by :func:`number_parts`."""
    value = (
        F.when(is_number_kind(k), as_double)
        .when((k == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )
    return finite(value)


def number(v: Column) -> Column:
    """A JSON number, or text of a decimal number, as a finite double.

    NULL for JSON null, booleans, objects, arrays, other text and values that
    overflow a double.
    """
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    value = (
        F.when(is_number_kind(k), F.try_variant_get(v, "$", "double"))
        .when((k == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )
    return finite(value)


def plain_number(text: Column) -> Column:
    """Shortest plain spelling of a JSON number: 17.0 and 1.7e1 are both 17."""
    value = text.try_cast("double")
    exact = lambda kind: F.when(text.try_cast(kind).cast("double") == value, text.try_cast(kind).cast("string"))
    spelled = F.coalesce(exact("decimal(38,18)"), exact("decimal(38,0)"), F.regexp_replace(text, r"\.0*(?=[eE])", ""))
    plain = F.when(text.rlike("[eE]"), spelled).otherwise(text)
    trimmed = F.when(plain.contains(".") & ~plain.rlike("[eE]"), F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", "")).otherwise(plain)
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
