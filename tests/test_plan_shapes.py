"""Tests for physical plan properties that determine job scalability."""

import re

import pytest

from kerbflow.plans.index import jobs
from kerbflow.session import sql_options


def get_executed_plan(spark, name: str, data_dir: str, capsys) -> str:
    """Run job ``name`` with automatic broadcast joins disabled and return its final physical plan."""
    with sql_options(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        result_df = jobs()[name](spark, data_dir)
        result_df.toArrow()
        result_df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("tag_rush_hour", 1, 0),
        ("stream_publish_topics", 1, 0),
        ("enrich_exact_by_device", 3, 4),
        ("enrich_interval", 2, 2),
        ("enrich_window", 3, 4),
        ("enrich_all_five_streams", 5, 1),
        ("enrichment_loss_audit", 3, 2),
        ("latest_row_per_device", 1, 1),
        ("destination_arrivals", 1, 3),
        ("position_jumps", 1, 3),
        ("trip_summaries", 1, 5),
        ("smooth_speed_series", 1, 6),
        ("incident_speed_impact", 2, 4),
        ("approx_heavy_senders", 5, 1),
    ],
)
def test_plan_stays_within_scan_and_shuffle_limits(
    spark, small_tables, capsys, name, scans, shuffles
):
    plan = get_executed_plan(spark, name, small_tables, capsys)
    assert plan.count("FileScan") <= scans
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    assert "EqualTo(status,Active)" in get_executed_plan(
        spark, "active_incidents", small_tables, capsys
    )
    plan = get_executed_plan(spark, "busiest_cameras_daily", small_tables, capsys)
    assert "IsNotNull(camera_id)" in plan and "snapshot" not in plan
    assert "description" not in get_executed_plan(
        spark, "enrich_exact_by_device", small_tables, capsys
    )
