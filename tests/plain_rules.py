"""Plain-Python statements of the feed, topic and upsert rules, used to check the Spark jobs.

They process one message at a time with the ``json`` module and share no code
with the library.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MISSING = object()


def _loads(text):
    def reject_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=reject_constant)


def _num(v):
    """A JSON number or decimal text as a finite float; None if bad."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        out = float(v)
    elif isinstance(v, str) and DECIMAL_TEXT.fullmatch(v):
        out = float(v)
    else:
        return None
    return out if math.isfinite(out) else None


def _text(v):
    if v is None or v is MISSING:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _get(obj, key):
    return obj.get(key, MISSING) if isinstance(obj, dict) else MISSING


def _amount(v, zero_default):
    if v is MISSING:
        return (0.0, None) if zero_default else (None, "missing_field")
    n = _num(v)
    return (n, None) if n is not None else (None, "bad_number")


def _event(venue, frame_id, o, i, symbol, side, price_v, qty_v, ts, zero_default, side_required):
    reason = None
    if symbol is None:
        reason = "missing_symbol"
    elif side_required and side is None:
        reason = "missing_side"
    price, r1 = _amount(price_v, zero_default)
    qty, r2 = _amount(qty_v, zero_default)
    if reason is None:
        if "missing_field" in (r1, r2):
            reason = "missing_field"
        elif "bad_number" in (r1, r2):
            reason = "bad_number"
    return dict(frame_id=frame_id, venue=venue, outer_pos=o, inner_pos=i, symbol=symbol, side=side,
                price=price, quantity=qty, timestamp=ts, reason=reason)


def frame_units(frame_id, venue, payload):
    """Units of one frame with fields and reject reason, by the venue rules."""
    try:
        j = _loads(payload)
    except (ValueError, TypeError):
        return [dict(frame_id=frame_id, venue=venue, outer_pos=None, inner_pos=None, reason="invalid_json")]
    out = []
    if venue == "binance":
        o = _get(_get(j, "data"), "o")
        if isinstance(o, dict):
            out.append(_event(venue, frame_id, 0, 0, _text(o.get("s")), _text(o.get("S")), _get(o, "p"), _get(o, "q"),
                              _text(o.get("T")), True, False))
    elif venue == "bybit":
        topic, data = _get(j, "topic"), _get(j, "data")
        if isinstance(topic, str) and topic.startswith("liquidation") and isinstance(data, dict):
            out.append(_event(venue, frame_id, 0, 0, _text(data.get("symbol")), _text(data.get("side")), _get(data, "price"),
                              _get(data, "size"), _text(data.get("updatedTime")), False, False))
    elif venue == "okx":
        if isinstance(j, dict) and "event" not in j and "arg" in j and "data" in j and _get(j["arg"], "channel") == "liquidation-orders":
            data = j["data"]
            if not isinstance(data, list):
                out.append(dict(frame_id=frame_id, venue=venue, outer_pos=None, inner_pos=None, reason="missing_field"))
            else:
                for o, item in enumerate(data):
                    sym = _text(_get(item, "instId"))
                    details = _get(item, "details")
                    if not isinstance(details, list):
                        out.append(dict(frame_id=frame_id, venue=venue, outer_pos=o, inner_pos=None,
                                        reason="missing_symbol" if sym is None else "missing_field"))
                        continue
                    for i, d in enumerate(details):
                        out.append(_event(venue, frame_id, o, i, sym, _text(_get(d, "side")), _get(d, "bkPx"), _get(d, "sz"),
                                          _text(_get(d, "ts")), False, False))
    elif venue == "kraken":
        if isinstance(j, dict) and "method" not in j and j.get("channel") == "trade" and isinstance(j.get("data"), list):
            for i, e in enumerate(j["data"]):
                sym = _text(_get(e, "symbol"))
                side = _text(_get(e, "side"))
                out.append(_event(venue, frame_id, 0, i, sym.replace("/", "-") if sym else sym, side.upper() if side else side,
                                  _get(e, "price"), _get(e, "qty"), _text(_get(e, "timestamp")), True, True))
    elif venue == "coinbase":
        if isinstance(j, dict) and j.get("channel") == "market_trades" and isinstance(j.get("events"), list):
            for o, ev in enumerate(j["events"]):
                trades = _get(ev, "trades")
                if not isinstance(trades, list):
                    continue
                for i, t in enumerate(trades):
                    side = _text(_get(t, "side"))
                    out.append(_event(venue, frame_id, o, i, _text(_get(t, "product_id")), side.upper() if side else side,
                                      _get(t, "price"), _get(t, "size"), _text(_get(t, "time")), True, True))
    return out


EVENT_FIELDS = ("exchange", "symbol", "side", "price", "quantity", "timestamp")


def decode_value(raw: bytes | None):
    """(reason, event dict) of one topic value by the decode rules."""
    if raw is None:
        return "invalid_json", None
    try:
        text = raw.decode("utf-8")
        j = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "invalid_json", None
    if not isinstance(j, dict):
        return "not_object", None
    ev = {}
    for f in ("exchange", "symbol", "side"):
        v = j.get(f)
        ev[f] = v if isinstance(v, str) else None
    for f in ("price", "quantity"):
        v = j.get(f)
        ev[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    t = j.get("timestamp")
    if isinstance(t, str):
        ev["timestamp"] = t
    elif isinstance(t, (int, float)) and not isinstance(t, bool):
        ev["timestamp"] = str(t) if isinstance(t, int) else repr(t)
    else:
        ev["timestamp"] = None
    if all(ev[f] is None for f in EVENT_FIELDS):
        return "no_event_fields", None
    return None, ev


ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?")


def parse_time(text):
    """UTC datetime (naive) of an event-time text, or None."""
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{13}", text):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
    if re.fullmatch(r"[0-9]{10}", text):
        return datetime(1970, 1, 1) + timedelta(seconds=int(text))
    m = ISO.fullmatch(text)
    if not m:
        return None
    try:
        base = datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micros = int((m.group(3) or "0")[:6].ljust(6, "0"))
    base = base + timedelta(microseconds=micros)
    off = m.group(4)
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        base = base - sign * timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return base


def upsert_reason(value):
    try:
        j = json.loads(value)
    except (ValueError, TypeError):
        return "invalid_json", None
    if not isinstance(j, dict) or "id" not in j:
        return "no_id", None
    if j["id"] is None:
        return "null_id", None
    v = j["id"]
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None, json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, float) and v.is_integer():
        return None, str(int(v))
    return None, str(v)
