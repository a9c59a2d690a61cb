"""A warehouse taken over from earlier loads, and car files that arrive late."""

from __future__ import annotations

import os

import pytest

from flatvault.operators import history
from flatvault.sources.tables import read_table
from tests.compare import canon
from tests.conftest import data_root


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_second_look_finds_no_more_to_drop(spark, size):
    versions = read_table(spark, os.path.join(data_root(), size), "offer_versions")
    once = history.real_changes(versions)
    assert canon(history.real_changes(once.select(versions.columns)).collect()) == canon(once.collect())
    assert 0 < once.count() < versions.count()
