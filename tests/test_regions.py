"""Region classification: list order, short forms and the alias-inside-alias trap (made-up names)."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatvault.functions.regions import region_variants, with_region


def test_short_forms(spark):
    names = {
        "Зорская область": ["зорская область", "зорская"],
        "Республика Вымия": ["республика вымия", "вымия"],
        "Лесной край": ["лесной край", "лесной"],
    }
    df = spark.createDataFrame([(n,) for n in names], "region string")
    assert {r[0]: r[1] for r in df.select("region", region_variants(F.col("region"))).collect()} == names


def test_first_match_in_list_order(spark):
    regions = spark.createDataFrame(
        [(1, "Зорская область", 1.0, 2.0, 9), (2, "Республика Вымия", 1.0, 2.0, 9), (3, "Озёрская область", 1.0, 2.0, 9)],
        "priority int, region string, lat double, lon double, zoom int",
    )
    aliases = spark.createDataFrame(
        [(1, "лесогорск", "Республика Вымия"), (2, "новолесогорск", "Озёрская область")],
        "priority int, alias string, region string",
    )
    rows = [
        ("ВЫМИЯ, ул. Главная, 1", "Республика Вымия"),
        ("Озёрская область, Зорская улица", "Зорская область"),
        ("Новолесогорск, пр-т Мира 2", "Республика Вымия"),
        ("Город без области", None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in rows], "address string")
    got = [r["region"] for r in with_region(df, regions, aliases).collect()]
    assert got == [r for _, r in rows]
