"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

from flatvault.plans import offers, serving
from tests.compare import duck
from tests.conftest import data_root

RK_SQL = "md5(cast(id_offer AS VARCHAR) || '#' || address)"


def test_active_offers_within_two_percent(spark):
    tables = os.path.join(data_root(), "sf0.1")
    got = {r["day"]: (r["rows"], r["offers"]) for r in offers.approx_active_offers(spark, tables).collect()}
    _, exact = duck(
        tables,
        f"SELECT CAST(dataflow_dttm AS DATE), count(*), count(DISTINCT {RK_SQL}) FROM offer_snapshots GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, rows, distinct in exact:
        g_rows, g_offers = got[day]
        assert g_rows == rows
        assert abs(g_offers - distinct) <= 0.02 * distinct


def test_quartiles_within_one_percent_rank(spark):
    tables = os.path.join(data_root(), "sf0.1")
    rows = serving._snapshot_rows_with_region(spark, tables)
    values = {}
    for r in rows.where("value > 0 AND region IS NOT NULL").select("region", "value").collect():
        values.setdefault(r["region"], []).append(r["value"])
    got = serving.region_median_rent(spark, tables).collect()
    assert {r["region"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["region"]])
        n = len(vs)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks, f"{col} is not an actual value"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
