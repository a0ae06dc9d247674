"""A slow, independent model of the detail load and the ledger in plain Python.

It reads the same raw rows and follows the written rules one row at a time
with ``json`` and ``decimal``, so the Spark jobs can be compared with it on
small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

TS_FORM = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
INT_FORM = re.compile(r"^\s*[+-]?\d+\s*$")
NUM_FORM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
CENT = Decimal("0.01")
TIERS = [(Fraction(4), Decimal("0.05"), Decimal("100")),
         (Fraction(9, 2), Decimal("0.07"), Decimal("150")),
         (Fraction(49, 10), Decimal("0.08"), Decimal("175")),
         (None, Decimal("0.10"), Decimal("200"))]


class Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate("duplicate key")
    return dict(pairs)


def load(text):
    """(kind, value): kind is 'ok', 'not_json' or 'not_object'."""
    if text is None:
        return "not_json", None
    try:
        value = json.loads(text, parse_float=Decimal, object_pairs_hook=_pairs,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, Duplicate):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    return "ok", value


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v)


def _ts(text):
    head = text[:19]
    if not TS_FORM.match(head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _dec(text):
    if not NUM_FORM.match(text):
        return None
    try:
        return Decimal(text.strip())
    except Exception:
        return None


def money(v):
    return None if v is None else v.quantize(CENT, rounding=ROUND_HALF_UP)


def type_payload(text):
    """(reason, row) with row = (order_id, order_ts, courier_id, rate, sum_raw, tip_raw)."""
    kind, o = load(text)
    if kind != "ok":
        return kind, None
    ts_t, rate_t, sum_t, tip_t = (as_text(o.get(k)) for k in ("order_ts", "rate", "sum", "tip_sum"))
    ts = _ts(ts_t) if ts_t is not None else None
    if ts_t is not None and ts is None:
        return "bad_order_ts", None
    rate = None
    if rate_t is not None:
        if not INT_FORM.match(rate_t) or not (-2**31 <= int(rate_t) < 2**31):
            return "bad_rate", None
        rate = int(rate_t)
    amounts = []
    for name, t in (("bad_sum", sum_t), ("bad_tip_sum", tip_t)):
        d = None
        if t is not None:
            d = _dec(t)
            if d is None or abs(money(d)) >= Decimal(10) ** 12:
                return name, None
        amounts.append(d)
    return None, (as_text(o.get("order_id")), ts, as_text(o.get("courier_id")), rate, *amounts)


def courier_ids(courier_payloads):
    ids = set()
    for t in courier_payloads:
        kind, o = load(t)
        if kind == "ok" and o.get("_id") is not None:
            ids.add(as_text(o["_id"]))
    return ids


def facts(staging_rows, courier_payloads):
    """Facts as dicts, from (id, workflow_value) staging rows."""
    ids = courier_ids(courier_payloads)
    groups = {}
    for sid, text in staging_rows:
        reason, row = type_payload(text)
        if reason is None:
            groups[row] = min(sid, groups.get(row, sid))
    out = []
    for (order_id, ts, courier, rate, s, t), fid in groups.items():
        sd, td = money(s), money(t)
        if sd is not None and sd <= 0:
            continue
        if td is not None and td < 0:
            continue
        if rate is not None and not 0 <= rate <= 5:
            continue
        if courier is not None and courier not in ids:
            continue
        out.append(dict(id=fid, order_id=order_id, order_ts=ts, courier_id=courier, rate=rate,
                        sum_delivery=sd, tip_sum=td))
    return out


def tier(rsum, rcount):
    if not rcount:
        return TIERS[-1]
    r = Fraction(rsum, rcount)
    for t in TIERS[:-1]:
        if r < t[0]:
            return t
    return TIERS[-1]


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals, Decimal(0)) if vals else None


def ledger(fact_rows, names, scope="all_time"):
    """Ledger rows keyed by (courier_id, year, month), without id."""
    by_courier = defaultdict(list)
    for f in fact_rows:
        by_courier[f["courier_id"]].append(f)
    groups = defaultdict(list)
    for f in fact_rows:
        ts = f["order_ts"]
        groups[(f["courier_id"], ts.year if ts else None, ts.month if ts else None)].append(f)
    out = {}
    for key, rows in groups.items():
        courier = key[0]
        basis = by_courier[courier] if scope == "all_time" else rows
        rates = [r["rate"] for r in basis if r["rate"] is not None]
        _, coef, minimum = tier(sum(rates), len(rates))
        pays = []
        for r in rows:
            if courier is None:
                pays.append(Decimal(200))
            else:
                cand = [x for x in (r["sum_delivery"] * coef if r["sum_delivery"] is not None else None,
                                    minimum) if x is not None]
                pays.append(max(cand))
        total = _sum(r["sum_delivery"] for r in rows)
        tips = _sum(r["tip_sum"] for r in rows)
        own = [r["rate"] for r in rows if r["rate"] is not None]
        pay = sum(pays, Decimal(0))
        out[key] = dict(
            courier_name=names.get(courier),
            orders_count=sum(1 for r in rows if r["order_id"] is not None),
            orders_total_sum=money(total),
            rate_avg=(Decimal(sum(own)) / Decimal(len(own))).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
            if own else None,
            order_processing_fee=money(total * Decimal("0.25")) if total is not None else None,
            courier_order_sum=money(pay),
            courier_tips_sum=money(tips),
            courier_reward_sum=money(pay + tips * Decimal("0.95")) if tips is not None else None,
        )
    return out


def courier_names(courier_payloads):
    """dim_couriers as {id: name}: ids having exactly one distinct (id, name) pair."""
    pairs = set()
    for t in set(courier_payloads):
        kind, o = load(t)
        if kind != "ok":
            raise ValueError("courier payload is not an object")
        pairs.add((as_text(o.get("_id")), as_text(o.get("name"))))
    count = defaultdict(int)
    for cid, _ in pairs:
        count[cid] += 1
    return {cid: name for cid, name in pairs if cid is not None and count[cid] == 1}
