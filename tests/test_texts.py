"""Display texts: labels, grouped roubles, coordinates and shortened descriptions."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatvault.functions import text
from flatvault.operators.search import exact_price

NB = "\u00a0"


def test_texts(spark):
    rows = [
        ("2", "25500 руб.", 47.1234565, 39.0, "x" * 100),
        ("Студия", "900", None, 39.0, "y" * 101),
        (None, "1234567,5", 0.0, 0.0, ""),
        ("3, Смежная", "договорная", 1.0, -1.0, None),
    ]
    df = spark.createDataFrame(rows, "rooms string, price string, lat double, lon double, d string")
    got = df.select(
        text.marker_label(F.col("rooms"), exact_price(F.col("price"))).alias("label"),
        text.rouble_text(exact_price(F.col("price"))).alias("rub"),
        text.coords_text(F.col("lat"), F.col("lon")).alias("xy"),
        text.short_description(F.col("d")).alias("sd"),
    ).collect()
    assert [r["label"] for r in got] == ["2к | 26 тыс", "1 тыс", "1235 тыс", "3к | 0 тыс"]
    assert [r["rub"] for r in got] == [f"25{NB}500{NB}₽", f"900{NB}₽", f"1{NB}234{NB}568{NB}₽", f"0{NB}₽"]
    assert [r["xy"] for r in got] == ["47.123457, 39.000000", None, "0.000000, 0.000000", "1.000000, -1.000000"]
    assert [r["sd"] for r in got] == ["x" * 100, "y" * 100 + "...", None, None]
