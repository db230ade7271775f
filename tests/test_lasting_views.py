"""Published views belong to the catalog, follow a refresh and leave no intermediate folders."""

import os

import pytest

from salesmart.operators import marts, unify
from salesmart.plans import enrich, layers
from salesmart.session import materialize, temporary_results
from salesmart.sources.catalog import publish_views
from tests.salesdata import golden


def _stored(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return set(os.listdir(root))


def test_temporary_results_go_with_their_block(spark):
    kept = materialize(spark.range(3), "kept")
    before = _stored(spark)
    with pytest.raises(ValueError), temporary_results(spark):
        assert materialize(spark.range(5), "passing").count() == 5
        assert len(_stored(spark)) == len(before) + 1
        raise ValueError
    assert _stored(spark) == before and kept.count() == 3


def test_views_outlast_the_session_and_follow_a_refresh(spark):
    other = spark.newSession()
    for rows in (3, 1, 7):
        assert publish_views({"vw_trial": spark.range(rows)}) == ["vw_trial"]
        assert other.table("vw_trial").count() == spark.table("vw_trial").count() == rows


def test_reporting_views_leave_no_intermediate_folders(spark):
    lines = materialize(enrich.enrich_lines(materialize(unify.unify_lines(golden(spark)), "unified")), "enriched")
    before = _stored(spark)
    published = layers.publish_views(lines, marts.product_summary(lines), marts.customer_summary(lines))
    assert {r.view_name: r.row_count for r in published.collect()} == {
        "vw_product_performance": 4, "vw_customer_behavior": 3, "vw_daily_analytics": 3,
        "vw_region_analytics": 2, "vw_customer_product_breakdown": 4}
    # The ranks of the views are worked out before their rows are stored.
    assert _stored(spark) == before
