"""The serving table after a refresh, after geocoding, and offers linked across sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from flatvault.operators.offers import with_keys
from flatvault.plans import serving
from flatvault.sources.tables import read_table
from tests.compare import canon
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_geocoding_fills_missing_pairs_and_nothing_else(spark, size):
    tables = os.path.join(data_root(), size)
    saved = serving.publish_bulk_geocode(spark, tables)
    # Corrections and geocodes together are what the serving table shows.
    assert canon(saved.drop("outcome").collect()) == canon(serving.offer_mart(spark, tables).collect())
    again = serving.geocode_missing(saved.drop("outcome"), serving.address_geocodes(spark, tables))
    assert canon(again.drop("outcome").collect()) == canon(saved.drop("outcome").collect())
    assert again.where(F.col("outcome") == "filled").count() == 0
