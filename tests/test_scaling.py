"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from gridstats import workspace
from gridstats.operators.containment import (
    cell_counts,
    aggregate_by_rectangle,
    points_in_cells,
)
from gridstats.operators.global_statistics import global_statistics
from gridstats.operators.incidents import build_weighted_points
from gridstats.operators.joins import get_broadcast_threshold, join_group_totals
from gridstats.operators.relational import summarise
from gridstats.operators.weights import by_contiguity, by_rings
from gridstats.plans.common import load_incident_points, load_grid
from gridstats.plans.incidents.jobs import daily_sufferer_counts
from gridstats.session import changed_settings
from gridstats.sources.tables import ParquetTables
from tests.support import get_final_plan, grid_of, make_lattice, collect_rows

SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_cell_counts_scans_each_table_once_with_column_pruning(spark, data_root):
    tables = ParquetTables(spark, str(data_root / "sf0.001"))
    plan = get_final_plan(cell_counts(load_incident_points(tables), load_grid(tables)))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "cardid:bigint",
        "id:bigint",
        "id:bigint,longitude:string,latitude:string",
    ]
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_city_filter_is_pushed_down_to_scan(spark, data_root):
    assert "StringContains(addresstext" in get_final_plan(
        daily_sufferer_counts(spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("10m", "BroadcastHashJoin"), ("10k", "SortMergeJoin")]
)
def test_grid_is_broadcast_only_if_replicated_size_fits_threshold(spark, limit, join):
    grid = grid_of(spark, make_lattice(10, 10))
    points_df = spark.range(10**5).selectExpr(
        "id / 1e4 AS x", "id / 1e4 AS y", "1L AS weight"
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert re.findall(
            r"\w+Join\b", get_final_plan(aggregate_by_rectangle(points_df, grid))
        ) == [join]


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("512b", 512), ("2MB", 2**21), ("1g", 2**30)]
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("rule", [by_contiguity, by_rings])
def test_cell_pairs_are_partially_aggregated_before_shuffle(spark, rule):
    plan = get_final_plan(
        global_statistics(
            rule(grid_of(spark, make_lattice(5, 5, 0.02, 0.02), range(25)))
        )
    )
    join_stage_plan = plan[: plan.index("SortMergeJoin")].rsplit("Exchange", 1)[1]
    assert "partial_sum" in join_stage_plan
    assert re.findall(r"\w+Join\b", plan) == ["SortMergeJoin"]


def test_skewed_join_key_is_split_without_row_explosion(spark):
    """Without pre-aggregation, the hot key alone would join into 2.5 billion points."""
    keys_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS n"
    )
    geocodes_df = keys_df.selectExpr(
        "key AS id", "string(n / 1e3) AS longitude", "'1' AS latitude"
    )
    members_df = keys_df.selectExpr("key AS cardid")
    points_df = build_weighted_points(
        spark.range(150_000), geocodes_df, {"weight": members_df}
    )
    total_df = summarise(points_df, [], "sum(weight)", "max(x)")
    with changed_settings(spark, SKEW_JOIN_CONFIG):
        assert "skew=true" in get_final_plan(total_df)
    assert total_df.collect()[0][0] == 50_000**2 + 100_000


def test_three_table_join_uses_three_shuffles(spark, as_on_a_cluster, data_root):
    points_df = load_incident_points(ParquetTables(spark, str(data_root / "sf0.001")))
    assert get_final_plan(points_df).count("Exchange") == 3


def test_oversized_cells_do_not_replicate_shuffled_points(spark):
    oversized_boxes = [
        (0.0, 500.0, 0.0, 500.0),
        (0.0, 9000.0, 0.0, 0.5),
        (0.0, 0.5, 0.0, 9000.0),
    ]
    grid = grid_of(spark, make_lattice(40, 40) + oversized_boxes)
    points_df = spark.range(4000).selectExpr("id / 100 AS x", "id / 100 AS y")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        matches_df = points_in_cells(points_df, grid)
        plan = get_final_plan(matches_df)
    assert len(matches_df.collect()) == 2 * 4000 + 2 * 50
    assert sorted(re.findall(r"\w+Join\b", plan)) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    shuffled_side = plan[plan.index("SortMergeJoin") : plan.index("BroadcastHashJoin")]
    assert len(re.findall(r"FLOOR\(\(x#", shuffled_side)) == 1


def test_skewed_bucket_is_split_across_partitions(spark):
    points_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        *(
            f"rand({seed}) * IF(id % 3 = 0, 1, 20) AS {axis}"
            for seed, axis in enumerate("xy")
        ),
        "1L AS weight",
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, no_broadcast_or_aqe):
        matches_df = points_in_cells(points_df, grid_of(spark, make_lattice(20, 20)))
        partition_counts_df = (
            matches_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 2 * 150_000 / 8


def test_join_group_totals_preserves_partitioning_for_single_large_group(spark):
    df = spark.range(0, 1000, numPartitions=8).selectExpr("id", "id DIV 5000 AS family")
    joined_df = join_group_totals(
        df, summarise(df, ["family"], "count(*) AS size"), ["family"]
    )
    per_partition_df = joined_df.selectExpr("spark_partition_id()", "size").distinct()
    assert sorted(collect_rows(per_partition_df)) == [
        (partition_id, 1000) for partition_id in range(8)
    ]


def test_duplicate_cells_are_counted_without_enumerating_pairs(spark):
    num_copies = 50_000
    grid = grid_of(
        spark,
        make_lattice(1, 1) * num_copies + make_lattice(4, 1)[1:],
        [7] * num_copies + [1, 2, 3],
    )
    counts_df = global_statistics(by_contiguity(grid)).select("n", "pair_count")
    assert collect_rows(counts_df) == [
        (num_copies + 3, num_copies * (num_copies + 1) + 4)
    ]


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Build a minimal SparkSession stub for testing checkpoint directory resolution."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_local_session_falls_back_to_temp_directory():
    assert "gridstats-" in workspace.get_shared_root(
        make_stub_session("local[2]", None)
    )
