"""Event-time parsing and UTC rendering that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time spellings, tried in this order on the whole text.
EPOCH_MILLIS = r"^[0-9]{13}\z"
EPOCH_SECONDS = r"^[0-9]{10}\z"
ISO_8601 = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

DAY_MICROS = 86_400_000_000
MILLIS, MICROS = 3, 6  # digits of a second's fraction


def parse_event_time(text: Column) -> Column:
    """UTC instant of an event-time text, or NULL.

    13 digits are epoch milliseconds, 10 digits epoch seconds; ISO-8601
    ``yyyy-MM-ddTHH:mm:ss`` takes an optional fraction of 1 to 9 digits, cut
    (not rounded) to microseconds, and an optional ``Z`` or ``+hh:mm`` offset,
    no offset meaning UTC.  Everything else, including ``2024`` and empty
    text, is NULL.
    """
    fraction = F.substring(F.regexp_extract(text, ISO_8601, 3), 1, 6)
    offset = F.regexp_extract(text, ISO_8601, 4)
    iso = F.concat(
        F.regexp_extract(text, ISO_8601, 1),
        F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        F.when(offset == "", F.lit("Z")).otherwise(offset),
    )
    is_iso = text.rlike(ISO_8601)
    return (
        F.when(text.rlike(EPOCH_MILLIS), F.timestamp_millis(text.cast("long")))
        .when(text.rlike(EPOCH_SECONDS), F.timestamp_seconds(text.cast("long")))
        .when(is_iso, iso.try_cast("timestamp"))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar day, counted from the instant and so the same in every session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_text(ts: Column, digits: int) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.fraction`` in UTC, whatever the session zone."""
    inside = F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS))
    part = lambda unit, size: F.lpad((F.floor(inside / F.lit(unit)) % size).cast("string"), 2, "0")
    fraction = F.lpad(F.floor(inside % F.lit(1_000_000) / F.lit(10 ** (6 - digits))).cast("string"), digits, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), part(3_600_000_000, 24), F.lit(":"),
                    part(60_000_000, 60), F.lit(":"), part(1_000_000, 60), F.lit("."), fraction)


def iso_millis(text: Column) -> Column:
    """13-digit epoch milliseconds rewritten as UTC ISO text; other text unchanged."""
    return F.when(
        text.rlike(EPOCH_MILLIS),
        utc_text(F.timestamp_millis(text.cast("long")), MILLIS),
    ).otherwise(text)
