"""Small worked cases: five refresh runs, three car days and the search filters.

All rows here are made up for the tests; places, marks and prices are invented.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T
from flatvault.operators import search
from flatvault.schema import  OFFER_PAYLOAD

D = decimal.Decimal


def _offer(run: str, ts: dt.datetime, key: int, payload: str):
    row = {c: None for c in OFFER_PAYLOAD}
    row.update(id_offer=key, address=f"Лесогорск, ул. Вымышленная, {key}", description=payload, price="20000")
    return (run, ts, *[row[c] for c in OFFER_PAYLOAD])


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _feed(day: dt.date, rate: str) -> tuple:
    xml = (
        '<?xml version="1.0" encoding="windows-1251"?><ValCurs><Valute><CharCode>EUR</CharCode><Nominal>1</Nominal>'
        f"<Value>1,0000</Value></Valute><Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>{rate}</Value></Valute></ValCurs>"
    )
    return (day, dt.datetime.combine(day, dt.time(12)), xml)


def test_search_filters_and_summary(spark):
    # Made-up serving rows: id, address, rooms, price, located.
    rows = [
        (1, "Зорская область, Лесогорск", "1", "20000.0 руб./ За месяц", True),
        (2, "ЗОРСКАЯ ОБЛАСТЬ, Озёрск", "2, Изолированная", "30000", True),
        (3, "Зорск-на-Реке, Мира 1", "1", "25000", True),
        (4, "Зорская область, Береговой", "1", "договорная", True),
        (5, "Зорская область, Холмы", "1", "15000", False),
    ]
    mart = spark.createDataFrame(
        [(str(i), i, a, r, p, 47.0 if ok else None, 39.0 if ok else None) for i, a, r, p, ok in rows],
        "apartment_offer_rk string, id_offer int, address string, amount_rooms string, price string, latitude double, longitude double",
    ).withColumns({"square": F.lit(None).cast("string"), "description": F.lit(None).cast("string"), "link_to_offer": F.lit(None).cast("string")})

    def run(region=None, low=None, high=None, rooms=None):
        hits = search.search(mart, region, low, high, rooms or [])
        located = hits.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        ids = sorted(r.id for r in search.cards(hits).collect())
        s = search.summary(located, "price").first()
        return ids, s["count"], s["averagePrice"]

    assert run() == ([1, 2, 3, 4], 4, 18750.0)
    assert run(low=0) == ([1, 2, 3, 4], 4, 18750.0)
    assert run(low="abc") == ([1, 2, 3, 4], 4, 18750.0)
    assert run(region="Зорская область") == ([1, 2, 4], 3, 16666.67)
    assert run(region="Зорская область", low="0") == ([1, 2], 2, 25000.0)
    assert run(rooms=["2"]) == ([2], 1, 30000.0)
    assert run(high="1") == ([], 0, 0.0)
