"""The offer refresh writes hub, satellite, rejects and cuts, and is safe to replay."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from flatvault.operators import history
from flatvault.operators.offers import likely_matches, satellite_delta
from flatvault.schema import BASE_SCHEMAS
from flatvault.sources.tables import read_table


def offers_ops_keys(rows):
    from pyspark.sql import functions as F

    from flatvault.operators import offers as offer_ops

    return offer_ops.with_keys(rows).where(F.col("apartment_offer_rk").isNotNull()).select("apartment_offer_rk").distinct()


def offers_snapshots(rows):
    from flatvault.operators import offers as offer_ops

    return offer_ops.snapshots_of(rows)


def _offers(spark, run: str, landed: str, ids: list[int]):
    """Made-up landed rows: one offer for each id, all with the same payload otherwise."""
    from pyspark.sql import functions as F

    from flatvault.schema import OFFER_PAYLOAD

    rows = spark.createDataFrame([(run, i, f"ул. Тестовая, {i}") for i in ids], "dataflow_id string, id_offer int, address string")
    other = [F.lit(None).cast("string").alias(c) for c in OFFER_PAYLOAD if c not in ("id_offer", "address")]
    rows = rows.select("*", F.lit(landed).cast("timestamp_ntz").alias("dataflow_dttm"), *other)
    return rows.select("dataflow_id", "dataflow_dttm", *OFFER_PAYLOAD)


def _empty_base(spark, folder: str, versions=None) -> str:
    """Stored tables without rows, but for those of ``versions``."""
    for t in ("offer_versions", "offer_hub", "load_cuts"):
        rows = spark.createDataFrame([], BASE_SCHEMAS[t]) if versions is None or t != "offer_versions" else versions
        rows.write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def _live(wh) -> set[int]:
    return {r.id_offer for r in history.live_rows(wh.satellite()).collect()}


def _staged_columns(spark, root: str) -> set[str]:
    """Columns of all tables that a load wrote on its way."""
    folders = {os.path.dirname(f) for f in glob.glob(f"{root}/**/staging/**/*.parquet", recursive=True)}
    return {c for f in folders for c in spark.read.parquet(f).columns}


def test_likely_matches_keep_every_wanted_row_and_few_others(spark):
    rows = spark.range(100_000).selectExpr("id AS a", "if(id % 10 = 0, NULL, cast(id AS string)) AS b", "'x' AS c")
    wanted = rows.where("a % 1000 = 1").select("a", "b")
    found = likely_matches(rows, wanted, ["a", "b"])
    assert found.columns == ["a", "b", "c"]
    assert found.where("a % 1000 = 1").count() == 100 and found.count() < 110
    assert likely_matches(rows, wanted.limit(0), ["a", "b"]).count() == 0
