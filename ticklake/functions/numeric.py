"""Exact money arithmetic, half-up rounding and number texts.

Doubles are taken at their shortest decimal text (``67012.3`` rather than the
binary expansion), which is what a trader and the stored text both mean.
Products and sums are done on those decimals, so rounding to 2 or 4 places is
exact and always half-up (away from zero on .5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions.jsonkind import finite

# Working decimal for prices, sizes and sums of them: 20 integer digits and
# 18 fraction digits.
MONEY = "decimal(38,18)"

# Float text as a Python-style store writes it: decimal with optional sign and
# exponent, or nan / inf / infinity in any case, white space around allowed.
FLOAT_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
FINITE_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def float_text(text: Column) -> Column:
    """Double of a float text (NaN and infinities allowed); NULL if not one."""
    t = F.lower(_strip(text))
    bare = F.regexp_replace(t, r"^[+-]", "")
    negative = t.startswith("-")
    special = (
        F.when(bare == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(text.rlike(FLOAT_TEXT), F.when(bare.isin("nan", "inf", "infinity"), special).otherwise(t.try_cast("double")))


def finite_text(text: Column) -> Column:
    """Double of a finite decimal text; NULL for nan, inf, None and other text."""
    return F.when(text.rlike(FINITE_TEXT), finite(_strip(text).try_cast("double")))


def text_decimal(text: Column) -> Column:
    """Exact decimal of a finite decimal text."""
    return F.when(text.rlike(FINITE_TEXT), _strip(text).try_cast(MONEY))


def shortest_decimal(x: Column) -> Column:
    """Exact decimal of a double's shortest decimal text; NULL unless finite."""
    return finite(x).cast("string").try_cast(MONEY)


def _mantissa_text(x: Column) -> tuple[Column, Column]:
    """Integer mantissa (as digit text) and power of ten of a finite double's decimal text.

    The text is Java's shortest form with a '.' and an optional exponent
    (``0.0003173``, ``1.2026096E7``, ``1.0E-5``); only string functions are used.
    """
    text = x.cast("string")
    base = F.substring_index(text, "E", 1)
    power = F.when(text.contains("E"), F.substring_index(text, "E", -1).cast("int")).otherwise(F.lit(0))
    whole = F.substring_index(base, ".", 1)
    fraction = F.regexp_replace(F.substring_index(base, ".", -1), "0+$", "")
    return F.concat(whole, fraction), power - F.length(fraction)


_EXACT_IN_DOUBLE = 2 ** 52


def product_parts(a: Column, b: Column) -> dict[str, Column]:
    """First stage of :func:`product_round`: mantissa texts and the power of ten of the product."""
    ta, pa = _mantissa_text(a)
    tb, pb = _mantissa_text(b)
    return {"_ta": ta, "_tb": tb, "_power": pa + pb}


def product_round(a: Column, b: Column, ta: Column, tb: Column, power: Column, places: int) -> Column:
    """Round the exact product of two doubles' decimal texts, half-up, to ``places``.

    ``ta``, ``tb`` and ``power`` come from :func:`product_parts`.  NULL when
    either input is NULL, NaN when either is NaN or infinite.  The integer
    mantissas are multiplied exactly: in ``long`` arithmetic when the product
    is small enough (the common case), else in ``decimal(38,0)``, where the
    product is put back at its power of ten as ``digitsE-exp`` text, read as a
    decimal and rounded once.
    """
    product = F.try_multiply(ta.try_cast("long"), tb.try_cast("long"))
    cut = -power - places  # digits of the exact product below the last kept place
    magnitude = F.abs(product)
    half = F.pow(F.lit(10), F.greatest(cut, F.lit(1)) - 1).cast("long") * 5
    scale = F.pow(F.lit(10), F.greatest(cut, F.lit(0))).cast("long")
    shifted = magnitude + F.when(cut > 0, half).otherwise(F.lit(0))
    kept = ((shifted - F.pmod(shifted, scale)) / scale).cast("long")
    grown = magnitude * F.pow(F.lit(10), F.greatest(-cut, F.lit(0))).cast("long")
    fast_ok = product.isNotNull() & (magnitude < _EXACT_IN_DOUBLE) & (cut <= 15) & (cut >= -3)
    units = F.when(cut > 0, kept).otherwise(grown)
    fast = F.when(product < 0, -units).otherwise(units).cast("double") / F.lit(10.0 ** places)

    wide = F.try_multiply(ta.try_cast("decimal(38,0)"), tb.try_cast("decimal(38,0)"))
    exact = F.concat(wide.cast("string"), F.lit("E"), power.cast("string")).try_cast(MONEY)
    # Beyond the decimal's range a double has no digits left to round.
    slow = F.coalesce(F.round(exact, places).cast("double"), a * b)

    bad = F.isnan(a) | F.isnan(b) | (F.abs(a) == float("inf")) | (F.abs(b) == float("inf"))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(bad, F.lit(float("nan")))
        .when(fast_ok, fast + F.lit(0.0))
        .otherwise(slow)
    )


def exact_product_round(a: Column, b: Column, places: int) -> Column:
    """One-expression form of :func:`product_round` (for small inputs and tests)."""
    parts = product_parts(a, b)
    return product_round(a, b, parts["_ta"], parts["_tb"], parts["_power"], places)


def notional(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact on their decimal texts, half-up to 2 places."""
    return exact_product_round(price, quantity, 2)


def round_half_up(x: Column, places: int) -> Column:
    """Half-up rounding of a double at its decimal text (Spark's ``round``)."""
    return F.round(x, places)


def side_sign(side: Column) -> Column:
    """buy 1.0, sell -1.0, anything else (NULL, blanks, padding) 0.0; case-blind."""
    s = F.lower(side)
    return F.when(s == "buy", F.lit(1.0)).when(s == "sell", F.lit(-1.0)).otherwise(F.lit(0.0))
