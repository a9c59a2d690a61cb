"""Relisted flats, usual rents, positions to check, the public preview and the next fetches against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flatvault.functions.text import without_phones
from flatvault.operators.groups import shared_value_groups
from flatvault.operators.offers import with_keys
from flatvault.plans import flats, rents, serving
from flatvault.sources.tables import read_table
from tests.compare import canon
from tests.conftest import data_root


def test_groups_over_long_chains(spark, scratch):
    chain = [(f"{(i * 37) % 500:03d}", str(v)) for i in range(500) for v in (i, i + 1)]
    rows = chain + [("alone", None), ("x", None), ("x", "shared"), ("y", "shared"), ("y", "shared")]
    found = dict(shared_value_groups(spark, spark.createDataFrame(rows, "key string, value string"), scratch).collect())
    assert found == {k: "000" for k, _ in chain} | {"alone": "alone", "x": "x", "y": "x"}


def test_relisted_flats(spark):
    tables = os.path.join(data_root(), "odd")
    rows = [r for r in with_keys(read_table(spark, tables, "offer_snapshots")).collect() if r.apartment_offer_rk]
    parent = {r.apartment_offer_rk: r.apartment_offer_rk for r in rows}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    first = {}
    for r in rows:
        looks = tuple(re.sub(r"\s", "", (v or "").lower()) for v in (r.address, r.amount_rooms, r.square, r.house_address))
        for value in [r.id_offer] + [looks] * all(looks):
            a, b = sorted((root(first.setdefault(value, r.apartment_offer_rk)), root(r.apartment_offer_rk)))
            parent[b] = a
    flat = defaultdict(list)
    for r in rows:
        flat[root(r.apartment_offer_rk)].append(r)
    want = set()
    for name, part in flat.items():
        keys, times = {r.apartment_offer_rk for r in part}, [r.dataflow_dttm for r in part]
        want |= {(k, name, len(keys), len({r.id_offer for r in part}), min(times), max(times)) for k in keys}
    found = [tuple(r) for r in flats.link_relisted_flats(spark, tables).collect()]
    assert len(found) == len(want) and set(found) == want and any(r[2] > r[3] for r in found)


def test_rents_do_not_look_at_held_out_prices(spark, scratch):
    """Made-up offers: rent depends on rooms and region; held-out prices are left out of what is learned."""
    rows = [(f"{i % 16:x}{i}", 10_000.0 * (1 + i % 3) + 20_000 * (i % 2) + i % 7, f"r{i % 2}", str(i % 3), None) for i in range(3000)]
    offers = spark.createDataFrame(rows, "apartment_offer_rk string, rent double, region string, rooms string, size string")
    model = rents.learn(spark, offers.where("apartment_offer_rk >= '2'"), f"{scratch}/model")
    found = rents.estimate(offers, model).collect()
    assert len(found) == 3000
    assert sum(abs(r.estimate - r.rent) for r in found) / 3000 < 4000  # one median for all is off by more than 10 000
    unknown = rents.estimate(spark.createDataFrame([("a", None, None, "9", "9")], offers.schema), model).first()
    assert unknown.estimate > 0
    nothing = rents.learn(spark, offers.limit(0), f"{scratch}/none")
    assert rents.estimate(offers.limit(1), nothing).first().estimate is None


def test_estimates_cover_every_offer(spark):
    tables = os.path.join(data_root(), "sf0.1")
    found = rents.estimate_rents(spark, tables).collect()
    held = [r for r in found if r.held_out]
    known = sorted(r.rent for r in found if r.rent is not None and not r.held_out)
    one = known[len(known) // 2]
    assert all(r.estimate > 0 for r in found) and all(r.rent for r in held)
    assert sum(abs(r.estimate - r.rent) for r in held) <= 1.05 * sum(abs(one - r.rent) for r in held)


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 6371 * math.acos(min(1.0, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_coordinates_to_check(spark, size):
    tables = os.path.join(data_root(), size)
    mart = serving._with_region(spark, tables, serving.offer_mart(spark, tables)).collect()
    centres = sorted(read_table(spark, tables, "area_regions").collect(), key=lambda r: r.priority)
    places = defaultdict(list)
    for r in mart:
        places[r.address].append(r)
    want = []
    for address, part in places.items():
        r = part[0]
        if r.latitude is None:
            want.append((address, "missing", len(part), r.region, None, None, None, None))
            continue
        away = {c.region: _km(r.latitude, r.longitude, c.lat, c.lon) for c in centres}
        near = min(away, key=away.get)
        if r.region in away and near != r.region:
            want.append((address, "elsewhere", len(part), r.region, r.latitude, r.longitude, near, away[r.region]))
    found = canon((*r[:7], None if r.km is None else round(r.km, 3)) for r in serving.coordinates_to_check(spark, tables).collect())
    assert found == canon((*r[:7], None if r[7] is None else round(r[7], 3)) for r in want) and found


def test_phone_numbers_in_texts(spark):
    # Made-up phone numbers for the test.
    cases = {
        "Звоните +7 (000) 123-45-67!": "Звоните ***!", "80001234567": "***", "25000 руб.": "25000 руб.", "": "", None: None,
        "8 000 123 45 67\n+70001234567": "***\n***", "180001234567": "180001234567", "800012345678": "800012345678",
        "8   0001234567": "8   0001234567", "5+70001234567": "5***", "+90001234567": "+90001234567", "8(000)-123-45-67.": "***.",
    }
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, want string")
    masked = without_phones(F.col("text"))
    assert [(r.text, r.got, r.again) for r in rows.select("text", "want", masked.alias("got"), without_phones(masked).alias("again")).collect()] == [
        (k, v, v) for k, v in cases.items()
    ]


def test_preview_hides_contacts_only(spark):
    tables = os.path.join(data_root(), "odd")
    shown = serving.publish_public_preview(spark, tables)
    assert "phones" not in shown.columns
    same = ["apartment_offer_rk", "amount_rooms", "address", "square", "link_to_offer", "latitude", "longitude"]
    assert canon(shown.select(same).collect()) == canon(serving.offer_mart(spark, tables).select(same).collect())
