"""Physical plans of the main jobs: no Python evaluation, no Cartesian or
nested-loop join, column pruning at the Parquet scan, and big inputs
combined map-side before the shuffles of existence checks."""

import os
import re

import pytest

from fulfilment import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "otif_by_business_unit", "kpi_scorecard", "kpi_fill_rate", "kpi_lead_time", "order_line_fulfilment",
        "rolling_28d_otif", "otif_weekly_trend", "source_quality_profile", "duplicate_delivery_items",
        "exceptions_summary", "open_demand_vs_stock", "delayed_deliveries", "row_security_warehouse",
        "secured_otif_by_business_unit", "worst_materials_fill_rate",
    ],
)
def test_no_python_or_cartesian(spark, root, name):
    p = plan(getattr(jobs, name)(spark, os.path.join(root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in p, (name, op)


def test_scan_reads_only_needed_columns(spark, root):
    df = jobs.returns_share(spark, os.path.join(root, "sf0.001"))
    p = plan(df)
    assert "ReadSchema: struct<ERDAT:date,AUART:string>" in p or "struct<ERDAT:date,AUART:string>" in p
    assert "KUNNR" not in p


@pytest.mark.parametrize("name", ["empty_deliveries", "open_order_lines"])
def test_anti_join_side_is_combined_before_the_shuffle(spark, root, name):
    """With no broadcast, the delivery items on the right of the anti join
    reach the shuffle only after a partial aggregate on the join key, so a
    key shared by very many items is not sent whole to one task."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(getattr(jobs, name)(spark, os.path.join(root, "sf0.001")))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in p and "LeftAnti" in p, p
    assert "partial_" in p or p.count("HashAggregate") >= 2, p


def test_reference_checks_of_large_targets_combine_before_the_shuffle(spark, root, monkeypatch):
    """With every reference target treated as large, the checked rows reach
    the shuffle only as partial per-value counts, and no target is
    broadcast."""
    from fulfilment.operators import quality

    monkeypatch.setattr(quality, "REFERENCE_BROADCAST_MAX_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.source_quality_profile(spark, os.path.join(root, "sf0.001"))
        p = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in p, p
    assert p.count("SortMergeJoin") == len(quality.REFERENCE_CHECKS), p
    per_value = re.findall(r"HashAggregate\(keys=\[\w+#\d+(?:, \w+#\d+)*\], functions=\[partial_count\(1\)\]", p)
    assert len(per_value) == len(quality.REFERENCE_CHECKS), p
