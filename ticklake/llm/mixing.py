"""Mixing sources to target weights by entropy balancing.

``targets`` says how many words each source should give.  Entropy balancing
then finds the sampling rates closest to "every word once" that meet these
totals.  Its convex dual has one multiplier a source and the rate of a document
is the exponential of its source's multiplier; as each constraint covers one
source, every source's Newton iterations run beside the others', on its own
row.  ``copies`` rounds the rates: documents of one source and size are alike,
so a source's sizes are visited from the longest down and each gets the number
of copies that keeps the running total on its rate.  The words taken miss the
target by less than the shortest documents hold.

Which documents of a size get the additional copy follows from a hash of their
ids, so reruns agree.  Documents are ranked inside 64 hash buckets a size, so a
source or a group of copies that holds a third of the rows is dealt to many
tasks.  What one task sees of a source is its list of distinct sizes.

Defined results for odd rows: a null text has size 0; a null source is a source
of its own, last in order; repeated rows are documents of their own; sources
without words have the target 0; an empty table gives an empty result.  Extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm import text as T

BUCKETS = 64
NEWTON_STEPS = 60


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target is over ``most`` times its source;
    what that leaves goes to the others by weight.  So each target is its cap
    or its weight times one common level, the highest that any set of capped
    sources implies.  The windows hold one row a source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = Window.orderBy("fill", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    weighed = sources.withColumn("place", place).withColumn("weight", weight).withColumn(
        "cap", most * F.col("source_size")).withColumn("fill", F.col("cap") / F.col("weight"))
    spare = F.sum("source_size").over(full) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return weighed.withColumn("level", spare / F.sum("weight").over(after)).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(full)).alias("target"))


def rate(size: Column, target: Column) -> Column:
    """exp of the multiplier m at which ``size * exp(m) = target``, by Newton's method on the dual."""
    step = lambda m, _: m + target / (size * F.exp(m)) - 1
    solved = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step))
    return F.when((size > 0) & (target > 0), solved).otherwise(0.0)


def copies(classes: pd.DataFrame) -> pd.DataFrame:
    """``copies`` for all documents of each size of one source together."""
    classes = classes.sort_values("size", ascending=False)
    sizes, counts = classes["size"].to_numpy(np.int64), classes["n"].to_numpy(np.int64)
    per_document = float(classes["rate"].iloc[0])
    most = int(np.ceil(round(per_document, 9)))
    due, taken, out = 0.0, 0, []
    for size, n in zip(sizes.tolist(), counts.tolist()):
        due += per_document * n * size
        out.append(min(max(round((due - taken) / size), 0), most * n) if size else 0)
        taken += out[-1] * size
    return classes.assign(copies=np.array(out, np.int64))


def mix(documents: DataFrame, weights: Sequence[float], share: float, most: float, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, size, source_size, target, taken (words, copies counted) and copies."""
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                            F.size(T.words(F.col(text_col))).cast("long").alias("size"),
                            F.xxhash64(id_col).alias("draw"))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int")).checkpoint()
    groups = rows.groupBy("source", "size", "bucket").agg(F.count("*").alias("here"))
    sources = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("here")).alias("source_size"))
    planned = targets(sources, weights, share, most).withColumn("rate", rate(F.col("source_size"), F.col("target")))
    classes = groups.groupBy("source", "size").agg(F.sum("here").alias("n"))
    classes = classes.join(planned.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    solved = classes.groupBy("source").applyInPandas(copies, classes.withColumn("copies", F.lit(0).cast("long")).schema)
    solved = solved.select(F.col("source").alias("of"), F.col("size").alias("of_size"), "source_size", "target", "n", "copies")
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.withColumn("earlier", F.coalesce(F.sum("here").over(earlier), F.lit(0)))
    dealt = offsets.join(solved, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))).select(
        "of", "of_size", F.col("bucket").alias("of_bucket"), "earlier", "source_size", "target", "n", "copies")
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id"))
    found = rows.withColumn("rank", rank).join(dealt, F.col("source").eqNullSafe(F.col("of")) & (
        F.col("size") == F.col("of_size")) & (F.col("bucket") == F.col("of_bucket")))
    each = F.expr("copies div n") + F.when(F.col("earlier") + F.col("rank") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    return found.withColumn("each", each).select(
        F.col("doc_id").alias(id_col), "size", "source_size", "target",
        (F.col("each") * F.col("size")).cast("long").alias("taken"), F.col("each").cast("long").alias("copies"))
