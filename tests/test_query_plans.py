"""Tests for physical plans: pushdown, shuffles and JVM-only execution."""

import re

import pytest

from ambit.plans import depots, files, proximity, retail, streams
from tests.support import TINY_LIMITS, physical_plan, collect_sorted, session_settings


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|RoundRobin|Single|shuffle)", plan))


def test_purchase_scans_use_predicate_pushdown_and_column_pruning(spark, typical_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filter_plan, popularity_plan = (
            physical_plan(q(spark, typical_dir))
            for q in (retail.filter_country, retail.popularity)
        )

    assert (
        "GreaterThan(quantity,0)" in filter_plan and "EqualTo(country," in filter_plan
    )
    assert (
        "ReadSchema: struct<product_id:string,quantity:bigint,customer_id:bigint>"
        in popularity_plan
    )


def test_popularity_partitions_by_product_and_customer_first(spark, typical_dir):
    plan = physical_plan(retail.popularity(spark, typical_dir))
    assert count_shuffles(plan) == 2
    assert re.search(
        r"hashpartitioning\(product_id#\d+, customer_id#\d+L, \d+\).*\n.*HashAggregate",
        plan,
    )


@pytest.mark.parametrize("query", [files.scan_transactions, depots.farthest_points])
def test_parsing_and_small_center_sets_avoid_shuffles_and_python_udfs(
    spark, typical_dir, query
):
    plan = physical_plan(query(spark, typical_dir))
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow|Pandas", plan)


def test_line_numbering_shuffles_only_file_list(spark, typical_dir):
    lines_plan, files_plan = physical_plan(files.scan_points(spark, typical_dir)).split(
        "BroadcastExchange"
    )
    assert "FileScan" in lines_plan and "FileScan" not in files_plan
    assert count_shuffles(lines_plan) == 0 and not re.search(
        "Python|Arrow|Pandas", lines_plan
    )


@pytest.mark.parametrize(
    "query", [depots.nearest_center, proximity.nearest_site, proximity.ball_weights]
)
def test_points_are_not_shuffled_when_other_side_fits_broadcast_limit(
    spark, typical_dir, query
):
    assert count_shuffles(physical_plan(query(spark, typical_dir))) == 0


@pytest.mark.parametrize("query", [proximity.nearest_site, proximity.ball_weights])
def test_tiles_are_cogrouped_without_nested_loop_join_above_broadcast_limit(
    spark, odd_dir, query
):
    expected = collect_sorted(query(spark, odd_dir))
    with session_settings(spark, TINY_LIMITS):
        result = query(spark, odd_dir)

    assert "CoGroups" in physical_plan(result) and not re.search(
        "NestedLoop|Cartesian", physical_plan(result)
    )
    assert collect_sorted(result) == expected


def test_filter_does_not_reparse_lines(spark, typical_dir):
    assert (
        physical_plan(
            files.scan_transactions(spark, typical_dir).where("quantity > 0")
        ).count("split(")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        files.scan_transactions,
        retail.rolling_popularity,
        streams.stream_center_load,
        streams.stream_daily_popularity,
    ],
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, odd_dir, query
):
    expected = collect_sorted(query(spark, odd_dir))
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert collect_sorted(query(spark, odd_dir)) == expected


def test_cache_is_empty_after_query_completes(spark, odd_dir):
    spark.catalog.clearCache()
    files.kcenter_direct_report(spark, odd_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
