"""A plain-Python, one-response-at-a-time loader used as the expected result.

It replays landed responses in (landed_at, response_id) order against a dict
of stored bars, exactly as a row-by-row loader would, so the set-based Spark
load can be compared with it.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def parse_time(text):
    if text is None:
        return None
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def parse_price(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("100000000") else None


def parse_volume(text):
    if text is None:
        return 0
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return 0
    return int(value) if value.is_finite() else 0


def naive(ts):
    return None if ts is None else ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def replay(vendor_rows, dim_rows, stored_rows, policy="strict"):
    """Return (bar table as {key: values}, summary as {response_id: tuple})."""
    active = {r["symbol"]: r["ticker_id"] for r in dim_rows if r["is_active"]}
    rows = {}
    for r in vendor_rows:
        rows.setdefault((r["response_id"], r["seq"]), r)
    responses = {}
    for r in rows.values():
        responses.setdefault(r["response_id"], []).append(r)
    order = sorted(responses, key=lambda rid: (min(naive(x["landed_at"]) for x in responses[rid]), rid))
    table = {}
    marks = {}
    for r in stored_rows:
        key = (r["ticker_id"], naive(r["fetched_at"]))
        table[key] = tuple(r[c] for c in ("open", "high", "low", "close", "adj_close", "volume"))
        marks[key[0]] = max(marks.get(key[0], key[1]), key[1])
    summary = {}
    for rid in order:
        group = responses[rid]
        symbol = min(x["symbol"] for x in group)
        ticker = active.get(symbol)
        if ticker is None:
            summary[rid] = (rid, symbol, None, 0, None, None, "rejected")
            continue
        valid = []
        for x in group:
            at = parse_time(x["datetime"])
            prices = [parse_price(x[c]) for c in ("open", "high", "low", "close")]
            if at is None or any(p is None for p in prices):
                continue
            valid.append((x["seq"], at, prices, parse_volume(x["volume"])))
        mark = marks.get(ticker) if policy == "strict" else None
        fresh = [v for v in valid if mark is None or v[1] > mark]
        for seq, at, prices, volume in sorted(fresh):
            table[(ticker, at)] = (*prices, prices[3], volume)
        if fresh:
            marks[ticker] = max(([mark] if mark else []) + [v[1] for v in fresh])
        newest = max((v[1] for v in fresh), default=None)
        summary[rid] = (rid, symbol, ticker, len(fresh), mark, newest, "success")
    return table, summary
