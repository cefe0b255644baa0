"""Normalise raw venue frames into one typed event feed, with rejects.

Every frame is parsed once.  Per venue, the frame is turned into a list of
*units* (one per event it may hold, with its outer and inner list position),
the list is exploded, and the unit's fields are read by the venue's rule.  A
unit either becomes an event or a reject with one reason; control frames,
acknowledgements, heartbeats, order-book frames and other channels give no
units at all.  The whole feed is one scan and one generator with no shuffle,
so it scales with the frame count and is indifferent to hot symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import jsonkind as J
from ticklake.operators.staging import fence


@dataclass(frozen=True)
class VenueRule:
    """Where a venue puts the event fields inside one unit of a frame."""

    venue: str  # value of the frame's venue column
    label: str  # exchange label the venue's events carry
    kind: str  # 'liquidation' or 'trade'
    symbol: str  # JSON path of the symbol
    symbol_on_parent: bool  # the symbol sits on the item that holds the unit
    side: str
    price: str
    quantity: str
    timestamp: str
    zero_when_missing: bool  # a missing price or size key reads as 0.0
    side_required: bool  # a missing side rejects the unit
    upper_side: bool  # side is upper-cased
    slash_to_dash: bool  # '/' in the symbol becomes '-'


# Field names and conventions of the five venues' messages.
VENUES = (
    VenueRule("binance", "Binance", "liquidation", "$.s", False, "$.S", "$.p", "$.q", "$.T", True, False, False, False),
    VenueRule("bybit", "bybit", "liquidation", "$.symbol", False, "$.side", "$.price", "$.size", "$.updatedTime", False, False, False, False),
    VenueRule("okx", "okx", "liquidation", "$.instId", True, "$.side", "$.bkPx", "$.sz", "$.ts", False, False, False, False),
    VenueRule("kraken", "kraken", "trade", "$.symbol", False, "$.side", "$.price", "$.qty", "$.timestamp", True, True, True, True),
    VenueRule("coinbase", "coinbase", "trade", "$.product_id", False, "$.side", "$.price", "$.size", "$.time", True, True, True, False),
)
RULES = {r.venue: r for r in VENUES}
# Venues whose frames hold lists of events; their events carry list positions.
LISTED_VENUES = ("okx", "kraken", "coinbase")

# Unit lists per venue, as SQL over the parsed payload ``j``.  A unit is
# (outer_pos, inner_pos, elem, parent, flaw); ``flaw`` marks a unit that is
# rejected for its shape before any field is read.
_UNIT = "named_struct('outer_pos', {o}, 'inner_pos', {i}, 'elem', {e}, 'parent', {p}, 'flaw', {f})"
_NO_INT = "cast(null as int)"
_NO_VAR = "cast(null as variant)"
_NO_TEXT = "cast(null as string)"


def _unit(o: str, i: str, e: str, p: str, f: str) -> str:
    return _UNIT.format(o=o, i=i, e=e, p=p, f=f)


_UNITS_SQL = {
    # data.o must be an object: one unit.
    "binance": f"""CASE WHEN try_variant_get(j, '$.data.o', 'map<string,variant>') IS NOT NULL
        THEN array({_unit('0', '0', "try_variant_get(j, '$.data.o', 'variant')", _NO_VAR, _NO_TEXT)}) END""",
    # A text topic starting with 'liquidation' and an object data: one unit.
    "bybit": f"""CASE WHEN schema_of_variant(try_variant_get(j, '$.topic', 'variant')) = 'STRING'
              AND startswith(try_variant_get(j, '$.topic', 'string'), 'liquidation')
              AND try_variant_get(j, '$.data', 'map<string,variant>') IS NOT NULL
        THEN array({_unit('0', '0', "try_variant_get(j, '$.data', 'variant')", _NO_VAR, _NO_TEXT)}) END""",
    # No event key, arg and data present, channel liquidation-orders: one unit
    # per details[] element of every data[] item.
    "okx": f"""CASE WHEN try_variant_get(j, '$', 'map<string,variant>') IS NOT NULL
              AND try_variant_get(j, '$.event', 'variant') IS NULL
              AND try_variant_get(j, '$.arg', 'variant') IS NOT NULL
              AND try_variant_get(j, '$.data', 'variant') IS NOT NULL
              AND try_variant_get(j, '$.arg.channel', 'string') = 'liquidation-orders'
        THEN coalesce(
          flatten(transform(try_variant_get(j, '$.data', 'array<variant>'), (item, o) ->
            coalesce(
              transform(try_variant_get(item, '$.details', 'array<variant>'), (d, i) ->
                {_unit('o', 'i', 'd', 'item', _NO_TEXT)}),
              array({_unit('o', _NO_INT, _NO_VAR, 'item', "'missing_field'")})))),
          array({_unit(_NO_INT, _NO_INT, _NO_VAR, _NO_VAR, "'missing_field'")})) END""",
    # An object without method, on channel trade, with a data list: one unit
    # per data[] element.
    "kraken": f"""CASE WHEN try_variant_get(j, '$', 'map<string,variant>') IS NOT NULL
              AND try_variant_get(j, '$.method', 'variant') IS NULL
              AND try_variant_get(j, '$.channel', 'string') = 'trade'
        THEN transform(try_variant_get(j, '$.data', 'array<variant>'), (e, i) ->
          {_unit('0', 'i', 'e', _NO_VAR, _NO_TEXT)}) END""",
    # Channel market_trades with an events list: one unit per trades[] element
    # of every events[] element whose trades is a list.
    "coinbase": f"""CASE WHEN try_variant_get(j, '$.channel', 'string') = 'market_trades'
        THEN flatten(transform(try_variant_get(j, '$.events', 'array<variant>'), (ev, o) ->
          coalesce(transform(try_variant_get(ev, '$.trades', 'array<variant>'), (t, i) ->
            {_unit('o', 'i', 't', _NO_VAR, _NO_TEXT)}), array()))) END""",
}


def _units(venue: Column) -> Column:
    invalid = f"array({_unit(_NO_INT, _NO_INT, _NO_VAR, _NO_VAR, chr(39) + 'invalid_json' + chr(39))})"
    branches = " ".join(f"WHEN venue = '{v}' THEN {sql}" for v, sql in _UNITS_SQL.items())
    known = ", ".join(f"'{v}'" for v in _UNITS_SQL)
    return F.expr(
        f"CASE WHEN venue IN ({known}) AND j IS NULL THEN {invalid} "
        f"ELSE CASE {branches} END END"
    )


def _by_venue(pick) -> Column:
    """A when-chain over the venue column, one branch per venue rule."""
    out = None
    for rule in VENUES:
        value = pick(rule)
        cond = F.col("venue") == rule.venue
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def frame_units(frames: DataFrame) -> DataFrame:
    """One row per unit of every frame, with its fields read and a reject reason.

    Columns: ``frame_id, venue, outer_pos, inner_pos, kind, label, symbol,
    side, price, quantity, timestamp, reason``.  ``reason`` is NULL for an
    event, else ``invalid_json``, ``missing_symbol``, ``missing_side``,
    ``missing_field`` or ``bad_number`` (the first that applies).

    The work is staged in projections so that each JSON lookup runs once per
    unit: the venue-specific lookups, then the number checks on their
    results, then the reason.
    """
    parsed = frames.select("frame_id", "venue", J.parse_json(F.col("payload")).alias("j"))
    units = parsed.select("frame_id", "venue", F.explode(_units(F.col("venue"))).alias("u")).select(
        "frame_id", "venue", "u.*"
    )
    elem, parent = F.col("elem"), F.col("parent")
    venue = F.col("venue")
    symbol = _by_venue(lambda r: J.field(parent if r.symbol_on_parent else elem, r.symbol, "string"))
    slash_to_dash = venue.isin(*[r.venue for r in VENUES if r.slash_to_dash])
    looked_up = units.select(
        "frame_id",
        "venue",
        "outer_pos",
        "inner_pos",
        "flaw",
        parent.isNull().alias("_no_parent"),
        _by_venue(lambda r: F.lit(r.kind)).alias("kind"),
        _by_venue(lambda r: F.lit(r.label)).alias("label"),
        F.when(slash_to_dash, F.translate(symbol, "/", "-")).otherwise(symbol).alias("symbol"),
        _by_venue(lambda r: J.field(elem, r.side, "string")).alias("_side"),
        _by_venue(lambda r: J.field(elem, r.price)).alias("_price_v"),
        _by_venue(lambda r: J.field(elem, r.quantity)).alias("_qty_v"),
        _by_venue(lambda r: J.field(elem, r.timestamp)).alias("_time_v"),
    )
    parts = []
    for name in ("price", "qty"):
        k, text, dbl = J.number_parts(F.col(f"_{name}_v"))
        parts += [F.col(f"_{name}_v").isNull().alias(f"_{name}_missing"), k.alias(f"_{name}_k"),
                  text.alias(f"_{name}_t"), dbl.alias(f"_{name}_d")]
    time_v, time = F.col("_time_v"), J.field(F.col("_time_v"), "$", "string")
    with_exponent = time.rlike(r"^-?[0-9.]+E-?[0-9]+$") & J.is_number_kind(J.kind(time_v))
    parts.append(F.when(with_exponent, J.plain_number(time)).otherwise(time).alias("timestamp"))
    typed = looked_up.select(*[c for c in looked_up.columns if c not in ("_price_v", "_qty_v", "_time_v")], *parts)
    typed = typed.select(
        *[c for c in typed.columns if not c.endswith(("_k", "_t", "_d"))],
        J.number_from(F.col("_price_k"), F.col("_price_t"), F.col("_price_d")).alias("_price_n"),
        J.number_from(F.col("_qty_k"), F.col("_qty_t"), F.col("_qty_d")).alias("_qty_n"),
    )
    zero_default = venue.isin(*[r.venue for r in VENUES if r.zero_when_missing])
    side_required = venue.isin(*[r.venue for r in VENUES if r.side_required])
    upper_side = venue.isin(*[r.venue for r in VENUES if r.upper_side])

    def amount(name: str) -> Column:
        return F.when(F.col(f"_{name}_missing") & zero_default, F.lit(0.0)).otherwise(F.col(f"_{name}_n"))

    missing_amount = (F.col("_price_missing") | F.col("_qty_missing")) & ~zero_default
    bad_amount = (~F.col("_price_missing") & F.col("_price_n").isNull()) | (~F.col("_qty_missing") & F.col("_qty_n").isNull())
    flaw = F.col("flaw")
    reason = (
        F.when(flaw == "invalid_json", flaw)
        .when((flaw == "missing_field") & F.col("_no_parent"), flaw)
        .when(F.col("symbol").isNull(), F.lit("missing_symbol"))
        .when(side_required & F.col("_side").isNull(), F.lit("missing_side"))
        .when(flaw.isNotNull(), flaw)
        .when(missing_amount, F.lit("missing_field"))
        .when(bad_amount, F.lit("bad_number"))
    )
    return fence(typed.select(
        "frame_id",
        "venue",
        "outer_pos",
        "inner_pos",
        "kind",
        "label",
        "symbol",
        F.when(upper_side, F.upper("_side")).otherwise(F.col("_side")).alias("side"),
        amount("price").alias("price"),
        amount("qty").alias("quantity"),
        "timestamp",
        reason.alias("reason"),
    ))


def normalize_venue(frames: DataFrame, venue: str) -> DataFrame:
    """Events of one venue by its own rules; exchange label and side case as sent."""
    if venue not in RULES:
        raise ValueError(f"unknown venue {venue!r}; expected one of {sorted(RULES)}")
    units = frame_units(frames.filter(F.col("venue") == venue)).filter(F.col("reason").isNull())
    cols = ["frame_id"]
    if venue in LISTED_VENUES:
        cols += ["outer_pos", "inner_pos"]
    return units.select(
        *cols,
        F.col("label").alias("exchange"),
        "symbol",
        "side",
        "price",
        "quantity",
        "timestamp",
    )


def unified_feed(frames: DataFrame) -> DataFrame:
    """All venues' events in one feed: exchange and side lower-cased, with kind.

    Nothing is de-duplicated: a repeated frame gives its events again.
    """
    return feed_of(frame_units(frames))


def feed_of(units: DataFrame) -> DataFrame:
    """The unified feed from the output of :func:`frame_units`."""
    return units.filter(F.col("reason").isNull()).select(
        "frame_id",
        F.col("outer_pos").cast("int").alias("outer_pos"),
        F.col("inner_pos").cast("int").alias("inner_pos"),
        "kind",
        F.lower("label").alias("exchange"),
        "symbol",
        F.lower("side").alias("side"),
        "price",
        "quantity",
        "timestamp",
    )


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames and frame units the venue rules reject, one reason each."""
    return rejects_of(frame_units(frames))


def rejects_of(units: DataFrame) -> DataFrame:
    """The rejects from the output of :func:`frame_units`."""
    return units.filter(F.col("reason").isNotNull()).select(
        "frame_id",
        "venue",
        F.col("outer_pos").cast("int").alias("outer_pos"),
        F.col("inner_pos").cast("int").alias("inner_pos"),
        "reason",
    )
