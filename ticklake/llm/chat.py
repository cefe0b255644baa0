"""Chat formatting from an event log.

Chat services store what happened, not what was said in the end: a message
opens, streamed deltas add to it, an edit replaces its text, a regeneration
discards it and streams anew.  ``fold`` sorts each message's events by
sequence number and keeps the text since its last edit or regeneration.
``render`` writes each conversation in one template and marks which characters
a model should learn: the texts of the assistant.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>`` per message.  Control
strings inside texts get one backslash after their first character, on top of
any that are there, so texts can neither open nor close a message and
``unescape`` restores them exactly.

Defined results for odd rows: null texts and roles are empty; messages open in
order of their first event, with ties by message id; exact copies of an event
count once; an event without a conversation or sequence number belongs to no
message and is ignored; a log without events gives no conversations.  Extra
columns are ignored.

Grouping is by message first, so a busy conversation is folded by many tasks;
only its finished messages meet, in the one value they make up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Control strings of common chat templates, after their first character.
CONTROL = r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\]|<SYS>>|</SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, at, message, role, text) of a log with the columns
    conv_id, seq, message, kind (open, delta, edit, regenerate), role and text."""
    event = F.struct(F.col("seq"), F.col("kind"), F.coalesce("text", F.lit("")).alias("text"))
    log = F.sort_array(F.collect_set(event))
    reset = F.array_max(F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["seq"]))
    said = F.filter("log", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    return (
        events.where("conv_id is not null and seq is not null")
        .groupBy("conv_id", "message")
        .agg(log.alias("log"), F.min("seq").alias("at"), F.min_by("role", "seq").alias("role"))
        .withColumn("reset", reset)
        .select("conv_id", "at", "message", F.coalesce("role", F.lit("")).alias("role"),
                F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and ``loss_spans``, the
    (start, end) code points of the text to learn from."""
    order = Window.partitionBy("conv_id").orderBy("at", "message")
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    parts = messages.select("conv_id", "at", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.withColumn("start", before + F.length("head")).groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("start", F.concat("head", "body", F.lit(END)).alias("text"), F.length("body").alias("size"),
                 (F.col("role") == LEARNED_ROLE).alias("learned")))).alias("parts"))
    return placed.select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learned"]),
                    lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["size"]).alias("end"))
                    ).alias("loss_spans"))


def turns(formatted: Column) -> Column:
    """The (role, text) pairs read back from a formatted conversation."""
    parts = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda p, i: i > 0)
    pairs = F.transform(parts, lambda p: F.split(F.substring_index(p, END, 1), SEPARATOR.replace("|", r"\|"), 2))
    return F.transform(pairs, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, end to end.

    Four bytes a character make each span a direct slice, however far into a
    long conversation it lies.  A leading U+FEFF would be taken for a byte-order
    mark, so each slice is decoded behind another character.
    """
    ahead = F.encode(F.lit("x"), "UTF-32")

    def spans(wide: Column) -> Column:
        return F.transform(loss_spans, lambda s: unescape(F.substring(F.decode(F.concat(ahead, F.substring(
            wide, (4 * s["start"] + 1).cast("int"), (4 * (s["end"] - s["start"])).cast("int"))), "UTF-32"), 2, (1 << 31) - 1)))

    return F.array_join(F.transform(F.array(F.encode(formatted, "UTF-32")), spans)[0], "")
