"""Keep the newest valid JSON message per id from a keyed topic.

Messages are ordered by broker time, then partition, then offset.  The last
counted message of an id replaces its whole record.  The newest message per
id is found with ``max_by`` in a grouped aggregate, which Spark combines on
the map side, so an id that holds a large share of the messages adds one
buffer per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import jsonkind as J

ORDER = ("timestamp", "partition", "offset")


def classify(messages: DataFrame) -> DataFrame:
    """Add ``id_json`` (the id as compact JSON) and ``reason`` (NULL when counted)."""
    j = J.parse_json(F.col("value"))
    id_v = J.field(j, "$.id")
    kind = J.kind(id_v)
    # Whole numbers of over 38 digits are doubles in a parsed value; their digits are in the text alone.
    digits = F.when(kind == "DOUBLE", F.regexp_extract(F.from_json("value", "id string")["id"], r"^-?[0-9]{39,}$", 0))
    number = F.coalesce(F.nullif(digits, F.lit("")), J.plain_number(J.field(id_v, "$", "string")))
    id_json = F.when(J.is_number_kind(kind), number).otherwise(F.to_json(id_v))
    reason = (
        F.when(j.isNull(), F.lit("invalid_json"))
        .when(id_v.isNull(), F.lit("no_id"))
        .when(kind == "VOID", F.lit("null_id"))
    )
    return messages.withColumn("reason", reason).withColumn("id_json", F.when(reason.isNull(), id_json))


def upsert_by_id(messages: DataFrame) -> DataFrame:
    """One row per id: the partition, offset and value of its last counted message."""
    counted = classify(messages).filter(F.col("reason").isNull())
    order = F.struct(*[F.col(c) for c in ORDER])
    latest = counted.groupBy("id_json").agg(
        F.max_by(F.struct("partition", "offset", "value", *[F.col(c).alias(f"_o_{c}") for c in ORDER]), order).alias("m")
    )
    return latest.select("id_json", "m.partition", "m.offset", "m.value")


def upsert_rejects(messages: DataFrame) -> DataFrame:
    """Messages the upsert skips, with the reason and the value as stored."""
    return classify(messages).filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")

