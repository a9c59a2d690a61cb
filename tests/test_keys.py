"""Business keys, change hashes and the number texts inside them."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from flatvault.functions.keys import decimal_text, float_text, offer_hub_key, offer_rk, payload_hashdiff

D = decimal.Decimal


def test_number_texts(spark):
    rows = [(D("100.50"), 2.0), (D("100.00"), 1.6), (D("0.10"), 1.4), (D("7.00"), 2.5), (None, None)]
    df = spark.createDataFrame(rows, "cost decimal(18,2), cap float")
    got = [tuple(r) for r in df.select(decimal_text(F.col("cost")), float_text(F.col("cap"))).collect()]
    assert got == [("100.5", "2"), ("100", "1.6"), ("0.1", "1.4"), ("7", "2.5"), (None, None)]


def test_offer_key_and_hash_rules(spark):
    df = spark.createDataFrame([(1, "Ростов"), (None, "x"), (2, None)], "id_offer int, address string")
    got = df.select(offer_hub_key().alias("k"), offer_rk().alias("rk")).collect()
    assert (got[0]["k"], got[0]["rk"]) == ("1#Ростов", "854013d61f09866bb18ef86d43551113")
    assert got[1]["rk"] is None and got[2]["rk"] is None
    # NULL and empty hash alike; '#' inside a value is not escaped.
    h = spark.createDataFrame([(None, "a#b"), ("", "a#b"), ("a", "#b")], "x string, y string").select(
        payload_hashdiff(["x", "y"]).alias("h")
    )
    hs = [r["h"] for r in h.collect()]
    assert hs[0] == hs[1] and hs[0] != hs[2]
    assert all(v is not None for v in hs)
