"""Clean-up of stored layers, views that follow a refresh, and erased personal data."""

import pytest

from salesmart.plans import layers
from salesmart.sources import catalog
from tests.salesdata import golden


@pytest.fixture
def refreshed(spark):
    layers.layered_refresh(golden(spark))
    return spark


def _left(spark, name):
    return catalog.stored_versions(spark, "trial", name).count()


def test_only_replaced_versions_go(spark):
    catalog.write_table(spark.range(3), "trial", "numbers")
    catalog.write_table(spark.range(4), "trial", "numbers")
    # A folder of the same form that the catalog module did not write.
    foreign = catalog.table_location(spark, "trial", "numbers")
    spark.range(10).write.parquet(foreign)
    assert catalog.remove_replaced_versions(spark, ["elsewhere"]) == 0
    assert catalog.remove_replaced_versions(spark, ["trial"], keep_minutes=5) == 0
    assert _left(spark, "numbers") == 17
    assert catalog.remove_replaced_versions(spark, ["trial"]) == 1
    assert _left(spark, "numbers") == 14 and spark.read.parquet(foreign).count() == 10
    assert catalog.read_table(spark, "trial", "numbers").count() == 4
    assert catalog.remove_replaced_versions(spark, ["trial"]) == 0
