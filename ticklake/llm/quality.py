"""Quality rules: base counts per document and cross-document line frequency.

Base rules look at one document alone: too few words, or too many words inside
repeated five-word windows.  The corpus rule looks at lines.  A normalised line
that documents of one host hold in many different surroundings is page
furniture: it is removed, and a document left with too little text is rejected.
Exact copies of a document count as one surrounding, so a group of them isn't
mistaken for furniture; removing copies is a near-duplicate operator's work.

Defined results for odd rows: a null text counts as empty and fails the base
rules; a null host is a host of its own; repeated rows are judged alike, each
on its own row; an empty table gives an empty result.  Extra columns are
ignored by ``judge`` and passed through by ``clean``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm import text as T

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_DOCS_PER_HOST = 10
MIN_CHARS_LEFT = 40


def repeat_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash.  Only texts with a repeated window
    sort their windows, so the usual text costs one pass.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]),
        )

    def starts(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return T.bind(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"],
        )))

    def covered(positions: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            positions, first,
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"],
        )

    return T.bind(T.bind(hashes, windows), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(starts(w)))).cast("long")


def base_counts(text: Column) -> list[Column]:
    """The base counts of one text, computed from the whole text; ``counts`` holds those of its words."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), T.has_word)
    return [
        F.length(full).cast("long").alias("n_chars"),
        F.regexp_count(full, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        T.bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        word_counts(text).alias("counts"),
    ]


def word_counts(text: Column) -> Column:
    return T.bind(T.words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeat_words(w).alias("n_repeat_words")))


def _failed() -> Column:
    n = F.col("counts.n_words")
    return (n < MIN_WORDS) | (100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def _depleted() -> Column:
    removed = F.coalesce("removed_chars", F.lit(0))
    return (removed > 0) & (F.col("n_chars") - removed < MIN_CHARS_LEFT)


def normalised(line: Column) -> Column:
    """Lines that differ in case, numbers or outer blanks only count as one line."""
    return F.lower(F.trim(F.regexp_replace(line, "[0-9]+", "0")))


def _keys(id_col: str, text_col: str, host_col: str) -> list[Column]:
    """What tells documents apart: repeated rows share it and are judged alike."""
    return [F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("body"), F.col(host_col).alias("host")]


def furniture(documents: DataFrame, id_col: str, text_col: str, host_col: str,
              max_docs: int = MAX_DOCS_PER_HOST) -> DataFrame:
    """Per document the lines to remove: doc, body, host, line hashes and their length.

    A line goes if documents of its host hold it in more than ``max_docs``
    different surroundings.  These are the nearest lines before and after it
    that at most ``max_docs`` documents hold, so the lines of a menu don't
    shield each other; for a page without such lines it is the page itself.  Every aggregation is combined before its shuffle, so a
    line or a host that fills a third of the table adds one row per task and
    group.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), T.has_word)
    placed = F.transform(lines, lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(normalised(x)).alias("line"), F.length(x).cast("long").alias("chars")))
    doc = ["doc", "body", "host"]
    held = (
        documents.select(*_keys(id_col, text_col, host_col), F.explode_outer(placed).alias("placed"))
        .where("placed is not null")  # explode would compute the lines once more to skip empty texts
        .select(*doc, "placed.*").distinct()
    )
    frequent = (
        held.select(*doc, "line").distinct().groupBy("host", "line").agg(F.count("*").alias("docs"))
        .where(F.col("docs") > max_docs).select(F.col("host").alias("at_host"), F.col("line").alias("at_line"))
    )

    def among(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
        return rows.join(chosen, F.col("host").eqNullSafe(F.col("at_host")) & (F.col("line") == F.col("at_line")), how)

    def nearest(order: Column) -> Column:
        rows = Window.partitionBy(*doc).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last(F.when(F.col("at_line").isNull(), F.col("line")), ignorenulls=True).over(rows)

    shared = (
        among(held, frequent, "left")
        .select(*doc, "line", "chars", "at_line", nearest(F.asc("at")).alias("before"), nearest(F.desc("at")).alias("after"),
                F.bit_xor("line").over(Window.partitionBy(*doc)).alias("page"))
        .where("at_line is not null")
        .groupBy(*doc, "line").agg(F.sum("chars").alias("chars"), F.min(F.struct(
            "before", "after", F.when(F.coalesce("before", "after").isNull(), F.col("page")).alias("page"))).alias("around"))
    )
    furnishing = (
        shared.select("host", "line", "around").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("places")).where(F.col("places") > max_docs)
        .select(F.col("host").alias("at_host"), F.col("line").alias("at_line"))
    )
    return among(shared, furnishing, "inner").groupBy(*doc).agg(
        F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))


def _same(left: DataFrame, right: DataFrame) -> Column:
    return (left["doc"].eqNullSafe(right["doc"]) & (left["body"] == right["body"])
            & left["host"].eqNullSafe(right["host"]))


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_docs: int = MAX_DOCS_PER_HOST) -> DataFrame:
    """One row per document: its counts, characters in removed lines, and the verdict ``kept``."""
    rows = documents.select(*_keys(id_col, text_col, host_col), *base_counts(F.col(text_col)))
    removed = furniture(documents, id_col, text_col, host_col, max_docs).drop("removed_lines")
    return rows.join(removed, _same(rows, removed), "left").select(
        rows["doc"].alias(id_col), "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines",
        "counts.n_repeat_words", _failed().alias("base_failed"), (~_failed() & ~_depleted()).alias("kept"),
        F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"),
    )


def clean(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_docs: int = MAX_DOCS_PER_HOST) -> DataFrame:
    """The documents that pass all rules, without their removed lines; columns as given."""
    removed = furniture(documents, id_col, text_col, host_col, max_docs)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    full = F.col(text_col)
    rows = documents.select(*_keys(id_col, text_col, host_col), row, F.length(full).alias("n_chars"),
                            word_counts(full).alias("counts"))
    rows = rows.where(~_failed())
    body = F.col("row")[text_col]
    left = F.array_join(F.filter(F.split(body, "\n"), lambda x: ~T.has_word(x)
                                 | ~F.array_contains("removed_lines", F.xxhash64(normalised(x)))), "\n")
    cut = F.when(F.col("removed_lines").isNull(), body).otherwise(left)
    return (
        rows.join(removed, _same(rows, removed), "left").where(~_depleted())
        .select(*[cut.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns])
    )
