"""Keep computed columns computed once.

Spark pushes a filter below the projection that computes the columns it
tests, substituting their expressions into the filter.  For the long JSON
and time expressions of this library that rebuilds one very large expression
per filter, which is slow to compile and evaluates shared parts repeatedly.
``fence`` passes the rows through a one-element generator: filters stop
above it, so every column is computed once, in its own projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
