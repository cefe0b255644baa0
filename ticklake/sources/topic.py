"""The event topic: distinct records, decoding, rejects and encoding.

A topic record is identified by ``(partition, offset)``.  Landing can store a
record twice; both copies are equal, so one row per position is kept.  The
same event published twice sits at two offsets and stays two records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import jsonkind as J
from ticklake.operators.staging import fence

POSITION = ("partition", "offset")

# Bare non-finite number tokens that JSON readers of the topic accept.
_NON_FINITE_TOKEN = r"((?<=[:\[,])\s*|^\s*)(-?Infinity|NaN)(?=\s*(?:[,\]}]|\z))"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic position, with the value as landed.

    The rows of a position are copies, so distinct rows are distinct records,
    which hashes without a sort.
    """
    return records.select(*POSITION, "value").distinct()


def decode(records: DataFrame) -> DataFrame:
    """Decode topic values into the six typed event fields plus a reject reason.

    Input has ``partition, offset, value`` (binary or text).  Output keeps every
    input row with ``exchange, symbol, side, price, quantity, timestamp`` and
    ``reason``: NULL for a decoded event, else ``invalid_json``,
    ``not_object`` or ``no_event_fields``.  ``value_text`` is the value as
    UTF-8 text.

    Text fields keep case and white space and must be JSON strings; a JSON
    number for ``timestamp`` becomes its digits.  ``price`` and ``quantity``
    must be JSON numbers, including the bare tokens NaN and Infinity; a quoted
    number is NULL.
    """
    value = F.col("value")
    if dict(records.dtypes)["value"] == "binary":
        valid = F.is_valid_utf8(value.cast("string"))
        text = F.make_valid_utf8(value.cast("string"))
    else:
        valid = value.isNotNull()
        text = value
    plain = F.when(text.rlike("NaN|Infinity"), F.regexp_replace(text, _NON_FINITE_TOKEN, "$1null")).otherwise(text)
    parsed = records.select(
        *[c for c in records.columns if c != "value"],
        text.alias("value_text"),
        F.when(valid, J.parse_json(plain)).alias("_j"),
        F.from_json(text, schemas.EVENT).alias("_e"),
    )
    j = F.col("_j")
    kinds = {name: J.kind(J.field(j, f"$.{name}")) for name in schemas.EVENT_FIELDS}

    def text_field(name: str) -> Column:
        return F.when(kinds[name] == "STRING", F.col(f"_e.{name}"))

    def number_field(name: str) -> Column:
        raw = F.col(f"_e.{name}")
        non_finite = F.isnan(raw) | (F.abs(raw) == float("inf"))
        return F.when(J.is_number_kind(kinds[name]), raw).when((kinds[name] == "VOID") & non_finite, raw)

    fields = {
        "exchange": text_field("exchange"),
        "symbol": text_field("symbol"),
        "side": text_field("side"),
        "price": number_field("price"),
        "quantity": number_field("quantity"),
        "timestamp": F.when(
            (kinds["timestamp"] == "STRING") | J.is_number_kind(kinds["timestamp"]),
            F.col("_e.timestamp"),
        ),
    }
    is_obj = J.is_object(j)
    out = parsed.select(
        *[c for c in parsed.columns if c not in ("_j", "_e")],
        *[F.when(is_obj, col).alias(name) for name, col in fields.items()],
        is_obj.alias("_obj"),
        j.isNull().alias("_invalid"),
    )
    any_field = F.greatest(*[F.col(n).isNotNull() for n in schemas.EVENT_FIELDS])
    reason = (
        F.when(F.col("_invalid"), F.lit("invalid_json"))
        .when(~F.col("_obj"), F.lit("not_object"))
        .when(~any_field, F.lit("no_event_fields"))
    )
    return fence(out.withColumn("reason", reason).drop("_obj", "_invalid"))


def decoded_events(records: DataFrame) -> DataFrame:
    """The records that decode, with ``partition, offset`` and the six fields."""
    return decode(records).filter(F.col("reason").isNull()).select(*POSITION, *schemas.EVENT_FIELDS)


def decode_rejects(records: DataFrame) -> DataFrame:
    """The records that do not decode, with the reason and the value text."""
    return (
        decode(records)
        .filter(F.col("reason").isNotNull())
        .select(*POSITION, "reason", F.col("value_text").alias("value"))
    )


def encode(events: DataFrame) -> DataFrame:
    """Topic records for events: symbol as UTF-8 key bytes, six fields as JSON text.

    Nulls are written as JSON null so that every record carries all six keys.
    """
    body = F.struct(*[F.col(n) for n in schemas.EVENT_FIELDS])
    return events.withColumn("key", F.encode(F.col("symbol"), "UTF-8")).withColumn(
        "value", F.to_json(body, {"ignoreNullFields": "false"})
    )
