"""Manual corrections against addresses: every match, few candidates."""

from __future__ import annotations

from flatvault.operators.coordinates import address_matches, correction_candidates


def test_common_beginnings_bring_few_candidates(spark):
    streets = [f"{a}{b}ова" for a in "бвгдж" for b in "аеиоуы"]
    addresses = [f"Город, ул. {s.title()}, {n}" for s in streets for n in (1, 2)] + [None, "", "ул", "УЛ. "]
    texts = [f"ул. {s}" for s in streets] + ["", None, "г", "УЛ", "ул. нет такой", "ул. бАова, 1"]
    fixes = [(i, t, 1.0, 2.0) for i, t in enumerate(texts)]
    a = spark.createDataFrame([(x,) for x in addresses * 2], "address string")
    f = spark.createDataFrame(fixes, "seq int, address string, latitude double, longitude double")
    want = {(x, i) for x in addresses if x is not None for i, t in enumerate(texts) if t and t.lower() in x.lower()}
    got = [tuple(r) for r in address_matches(a, f).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    pairs = {(r["address"], r["seq"]) for r in correction_candidates(a, f).collect()}
    assert len(pairs) <= 1.5 * len(want)
