"""The published views read the stored tables, not copies made when they were registered."""

from __future__ import annotations

from hitparade.plans.analytics import ANALYTIC_VIEWS, publish_views
from hitparade.sources.tables import read_rules, scan_charts_from


def test_views_scan_the_tables(spark, sf0001):
    publish_views(spark, scan_charts_from(spark, sf0001), read_rules(spark, sf0001))
    for name in ANALYTIC_VIEWS:
        plan = spark.table(name)._jdf.queryExecution().optimizedPlan().toString()
        assert "LogicalRDD" not in plan and "Relation" in plan, f"{name} reads a copy"
