"""Physical plans: one shared shuffle for the previous-fix window, no Python in
batch speed and alert plans, filters and column pruning at the Parquet scan."""

from __future__ import annotations

import re

import pytest

from roadpulse.plans import alerting, trajectory


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_previous_fix_window_shuffles_the_input_once(spark, sf001, static_plans):
    p = plan(trajectory.vehicle_speed(spark, sf001))
    assert p.count("FileScan") == 1 and "ReusedExchange" in p
    assert len(re.findall(r"- Exchange hashpartitioning\(_key#\d+, _slice", p)) == 1


@pytest.mark.parametrize("job", [trajectory.vehicle_speed, alerting.alerts_enriched, alerting.latest_enriched_alert,
                                  trajectory.vehicle_trips])
def test_batch_plans_stay_in_the_jvm(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", p)


def test_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    p = plan(alerting.dual_sensor_alerts(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(engine_temperature,210\)", p)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(average_rpm,7500\)", p)


def test_columns_are_pruned_at_the_scan(spark, sf001):
    p = plan(trajectory.location_heatmap(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", p)
    assert schemas and all("seq" not in s and "ts:" not in s for s in schemas)


def test_dimension_join_is_broadcast(spark, sf001, static_plans):
    assert "BroadcastHashJoin" in plan(alerting.alerts_enriched(spark, sf001))


def test_sensor_rules_filter_at_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    p = plan(alerting.sensor_alerts(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*Or\(", p)
