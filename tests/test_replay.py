"""The declarative snapshot replay equals a plain sequential load, snapshot by snapshot."""

from __future__ import annotations

import decimal
import hashlib
import os
import xml.etree.ElementTree as ET

import numpy as np
import pyarrow.parquet as pq
import pytest

from flatvault.plans import offers
from flatvault.schema import OFFER_PAYLOAD
from tests.compare import canon
from tests.conftest import data_root


def _md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def _text(v) -> str:
    return "" if v is None else str(v)


def _rows(path):
    return pq.read_table(path).to_pylist()


def _nulls_first(values):
    return tuple((v is not None, v) for v in values)


def sequential_offer_load(tables: str) -> list[tuple]:
    versions = _rows(os.path.join(tables, "offer_versions.parquet"))
    state = {}
    by_key = {}
    for r in versions:
        if r["apartment_offer_rk"] is not None:
            by_key.setdefault(r["apartment_offer_rk"], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (-r["valid_from"].timestamp(), -r["delete_flg"], r["hashdiff_key"], r["dataflow_id"]))
        cur = rs[0]
        if cur["delete_flg"] == 0:
            state[k] = cur
    raw = _rows(os.path.join(tables, "offer_snapshots.parquet"))
    snaps = {}
    for r in raw:
        snaps.setdefault(r["dataflow_id"], []).append(r)
    order = sorted(snaps, key=lambda s: (min(r["dataflow_dttm"] for r in snaps[s]), s))
    out = []
    for sid in order:
        ts = min(r["dataflow_dttm"] for r in snaps[sid])
        picked = {}
        for r in snaps[sid]:
            if r["id_offer"] is None or r["address"] is None:
                continue
            k = _md5(f"{r['id_offer']}#{r['address']}")
            h = _md5("#".join(_text(r[c]) for c in OFFER_PAYLOAD))
            cand = (h, _nulls_first([r[c] for c in OFFER_PAYLOAD]), dict(r, hashdiff_key=h))
            if k not in picked or cand[:2] < picked[k][:2]:
                picked[k] = cand
        for k, (h, _, r) in picked.items():
            cur = state.get(k)
            if cur is None or cur["hashdiff_key"] != h:
                out.append((k, ts, sid, "new" if cur is None else "changed", h, 0, r["id_offer"], r["address"], r["price"]))
                state[k] = r
        for k in [k for k in state if k not in picked]:
            cur = state.pop(k)
            out.append((k, ts, sid, "deleted", cur["hashdiff_key"], 1, cur["id_offer"], cur["address"], cur["price"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_satellite_load_equals_sequential(spark, scale):
    tables = os.path.join(data_root(), scale)
    got = offers.load_offer_satellite(spark, tables).collect()
    assert canon(got) == canon(sequential_offer_load(tables))


def _rate(xml: str):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    for v in root.iter("Valute"):
        if v.findtext("CharCode") == "USD":
            return decimal.Decimal(v.findtext("Value").strip().replace(",", "."))
    return None


def _float_text(x) -> str:
    return np.format_float_positional(np.float32(x), trim="-")


def _cost_text(c: decimal.Decimal) -> str:
    s = f"{c:f}"
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def sequential_car_load(tables: str) -> list[tuple]:
    feeds = _rows(os.path.join(tables, "currency_feeds.parquet"))
    best = {}
    for f in feeds:
        r = _rate(f["xml"])
        if r is not None and (f["day"] not in best or f["fetched_at"] > best[f["day"]][0]):
            best[f["day"]] = (f["fetched_at"], r)
    prices = _rows(os.path.join(tables, "car_prices.parquet"))
    files = {}
    for r in prices:
        files.setdefault(r["source_file"], []).append(r)
    import datetime as dt

    def day_of(name):
        y, m, d = name[:-4].split("-")
        return dt.date(int(y), int(m), int(d))

    state, out = {}, []
    for name in sorted(files, key=day_of):
        day = day_of(name)
        rate = best[day][1]
        picked = {}
        for r in files[name]:
            parts = [r["mark"], r["model"], r["engine_capacity"], r["year_of_release"]]
            if any(p is None for p in parts):
                continue
            kt = f"{r['mark']}#{r['model']}#{_float_text(r['engine_capacity'])}#{r['year_of_release']}"
            k = _md5(kt)
            h = None if r["cost"] is None else _md5(kt + "#" + _cost_text(r["cost"]))
            cand = (_nulls_first([h, r["cost"], r["file_date_of_relevance"]]), h, r)
            if k not in picked or cand[0] < picked[k][0]:
                picked[k] = cand
        for k, (_, h, r) in picked.items():
            cur = state.get(k)
            if cur is None or cur[0] != h:
                cost = None if r["cost"] is None else (r["cost"] * rate).quantize(decimal.Decimal("0.000001"))
                state[k] = (h, cost)
                out.append((k, day, h, cost, 0))
        for k in [k for k in state if k not in picked]:
            h, cost = state.pop(k)
            out.append((k, day, h, cost, 1))
    return out


def _car_days(tables: str):
    """Per file day: the sequential load's classification of every car, and the state after it."""
    import datetime as dt

    feeds = _rows(os.path.join(tables, "currency_feeds.parquet"))
    best = {}
    for f in feeds:
        r = _rate(f["xml"])
        if r is not None and (f["day"] not in best or f["fetched_at"] > best[f["day"]][0]):
            best[f["day"]] = (f["fetched_at"], r)
    files = {}
    for r in _rows(os.path.join(tables, "car_prices.parquet")):
        files.setdefault(r["source_file"], []).append(r)

    def day_of(name):
        y, m, d = name[:-4].split("-")
        return dt.date(int(y), int(m), int(d))

    state, out = {}, []
    for name in sorted(files, key=day_of):
        day = day_of(name)
        rate = best[day][1]
        picked, rejected, counts = {}, 0, {}
        for r in files[name]:
            parts = [r["mark"], r["model"], r["engine_capacity"], r["year_of_release"]]
            if any(p is None for p in parts):
                rejected += 1
                continue
            kt = f"{r['mark']}#{r['model']}#{_float_text(r['engine_capacity'])}#{r['year_of_release']}"
            k = _md5(kt)
            counts[k] = counts.get(k, 0) + 1
            h = None if r["cost"] is None else _md5(kt + "#" + _cost_text(r["cost"]))
            cand = (_nulls_first([h, r["cost"], r["file_date_of_relevance"]]), h, r)
            if k not in picked or cand[0] < picked[k][0]:
                picked[k] = cand
        kinds = {"new": 0, "changed": 0, "unchanged": 0}
        for k, (_, h, r) in picked.items():
            cur = state.get(k)
            if cur is None:
                kinds["new"] += 1
            elif cur[0] != h:
                kinds["changed"] += 1
            else:
                kinds["unchanged"] += 1
                continue
            cost = None if r["cost"] is None else (r["cost"] * rate).quantize(decimal.Decimal("0.000001"))
            state[k] = (h, cost, r["cost"], dt.datetime.combine(day, dt.time()))
        gone = [k for k in state if k not in picked]
        for k in gone:
            state.pop(k)
        dup = sum(1 for c in counts.values() if c > 1)
        out.append((name, day, kinds, len(gone), rejected, dup, dict(state)))
    return out
