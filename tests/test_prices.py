"""The two price rules on typical and odd free-text prices."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flatvault.functions.prices import comparable_price, display_price

CASES = [
    # text, shown value, filter value
    ("20000.0 руб./ За месяц", 20000.0, 20000.0),
    ("20,000 руб", 20.0, 20000.0),
    ("20 000 руб.", 20.0, 20.0),
    (" 15000 руб.", 15000.0, None),
    ("\t15000 руб.", 15000.0, None),
    (" 15000 руб.", 15000.0, None),
    ("от 18000", 0.0, None),
    ("договорная", 0.0, None),
    ("20000.0руб.", 20000.0, None),
    ("25000руб.", 25000.0, 25000.0),
    ("15000-20000", 15000.0, 1500020000.0),
    ("", 0.0, None),
    ("   ", 0.0, None),
    (None, 0.0, None),
]


@pytest.fixture(scope="module")
def evaluated(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "price string")
    rows = df.select("price", display_price(F.col("price")).alias("d"), comparable_price(F.col("price")).alias("c")).collect()
    return {r["price"]: (r["d"], r["c"]) for r in rows}


@pytest.mark.parametrize("text,shown,filtered", CASES)
def test_price_rules(evaluated, text, shown, filtered):
    assert evaluated[text] == (shown, filtered)


def test_run_search_with_ignored_bounds(spark):
    import os

    from flatvault.plans import serving
    from tests.conftest import data_root

    tables = os.path.join(data_root(), "sf0.01")
    cards, summary = serving.run_search(spark, tables, region="", min_price="", max_price="abc", rooms=[])
    located = serving.offer_mart(spark, tables).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    assert cards.count() == located.count()
    assert summary.first()["count"] == located.count()


def test_price_bounds_as_a_search_form_sends_them():
    from flatvault.operators.search import price_bound

    assert price_bound("") is None
    assert price_bound("   ") is None
    assert price_bound("abc") is None
    assert price_bound(None) is None
    assert price_bound(0) is None
    assert price_bound(0.0) is None
    assert price_bound("0") == 0.0
    assert price_bound("15000") == 15000.0
    assert price_bound(25000) == 25000.0
