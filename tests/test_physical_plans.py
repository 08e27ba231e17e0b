"""Test the physical plan properties that determine how the core jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from footfall.operators.engagement import client_totals
from footfall.operators.joins import look_up
from footfall.operators.sequence import CHUNK_BYTES, collect_hit_chunks
from footfall.operators.sessions import (
    hits_to_spans,
    add_session_columns_to_spans,
    sessionize,
)
from footfall.plans.automation import heavy_hitters, sketch_in_groups
from footfall.plans.engagement import daily_top_clients
from footfall.plans.log_analysis import successful_hits
from footfall.plans.navigation import top_navigation_paths
from footfall.plans.sessions import (
    assign_session_ids,
    sessions_with_max_length,
    url_counts,
)
from footfall.plans.tuning import gap_threshold_sweep
from footfall.sinks.session_report import write_session_report
from footfall.sources.requests import read_hits
from footfall.sources.tables import read_table, table_path
from footfall.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_skew_limits(spark):
    """Disable auto-broadcast joins and lower the AQE skew thresholds so partitions of a few kilobytes can be split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_parsing_evaluates_line_regex_once_in_jvm(spark, mixed_dir, tmp_path, plan_of):
    lines_df = read_table(spark, mixed_dir, "access_log").repartition(
        spark.sparkContext.defaultParallelism
    )
    lines_df.write.parquet(table_path(str(tmp_path), "access_log"))
    plan = plan_of(successful_hits(spark, str(tmp_path)))
    assert plan.count("RLIKE(log_line") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_single_small_file_is_repartitioned_before_parsing(spark, mixed_dir, plan_of):
    plan = plan_of(successful_hits(spark, mixed_dir))
    assert plan.count("Exchange") == (
        1 if spark.sparkContext.defaultParallelism > 2 else 0
    )
    assert "RLIKE" not in plan.partition("Exchange")[2]


def test_client_totals_read_four_columns_and_shuffle_only_spans(
    spark, mixed_dir, plan_of
):
    totals_df = client_totals(sessionize(read_hits(spark, mixed_dir)))
    formatted_plan = plan_of(totals_df, "formatted")
    assert (
        "EqualTo(elb_status_code,200), EqualTo(backend_status_code,200)"
        in formatted_plan
    )
    assert (
        "ReadSchema: struct<ts:timestamp,client_ip:string,elb_status_code:int,backend_status_code:int>"
        in formatted_plan
    )
    plan = plan_of(totals_df)
    assert plan.count("Exchange") == 2
    assert "partial_min" in plan.rpartition("Exchange")[2]


def test_gap_threshold_sweep_scans_input_once(spark, mixed_dir, plan_of):
    plan = plan_of(gap_threshold_sweep(spark, mixed_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 3)


def test_hits_are_sorted_by_slot_and_shuffled_once(spark, mixed_dir, plan_of):
    plan = plan_of(assign_session_ids(spark, mixed_dir))
    assert re.search(r"row_number\(\) windowspecdefinition\(client_ip#\d+, slot#", plan)
    # One exchange shuffles the hits; the other three shuffle only one row per cell.
    assert plan.count("Exchange") == 4


def test_daily_top_clients_applies_limit_before_shuffle(spark, mixed_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(daily_top_clients(spark, mixed_dir))
    )


@pytest.mark.parametrize(
    ("join", "is_split"), [(look_up, True), (DataFrame.join, False)]
)
def test_only_look_up_uses_skew_join_against_own_aggregate(
    spark, small_skew_limits, plan_of, join, is_split
):
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        join(df, df.groupBy("key").count(), "key").groupBy("key").max("count", "value")
    )
    assert len(joined_df.collect()) == 20_001
    assert ("skew=true" in plan_of(joined_df)) == is_split


def test_session_assignment_splits_skewed_slot(spark, small_skew_limits, plan_of):
    hits_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS client_ip",
        "id AS time_ms",
        "md5(string(id)) AS url",
    )
    counts_df = url_counts(hits_df)
    assert len(counts_df.collect()) == 40_000
    assert "skew=true" in plan_of(counts_df)


def test_session_assignment_distributes_duplicate_rows_without_aqe_skew_join(
    spark, many_partitions
):
    hits_df = spark.range(0, 6000, numPartitions=4).selectExpr(
        "string(if(id % 4 = 0, id, 1)) client_ip", "5L time_ms"
    )
    result = (
        add_session_columns_to_spans(hits_to_spans(hits_df), crowded_slot_hits=200)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result.session_hits.value_counts().to_dict() == {4500: 4500, 1: 1500}
    assert result.task.value_counts().max() < 1500


def test_session_report_write_avoids_window_and_collect_list(
    spark, mixed_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda writer, path: plans.append(plan_of(writer._df))
    )
    write_session_report(
        materialize(
            collect_hit_chunks(successful_hits(spark, mixed_dir), ("ts_text", "url"))
        ),
        "unused",
    )
    assert "Window" not in plans[0]
    assert "collect_list" not in plans[0]


def test_chunks_of_long_urls_stay_within_byte_limit(spark):
    hits_df = spark.range(1500).selectExpr(
        "'one' AS client_ip", "id AS time_ms", "repeat('x', 2000) AS url"
    )
    hit_counts = (
        collect_hit_chunks(hits_df, ["url"]).select("hit_count").toPandas().hit_count
    )
    assert hit_counts.sum() == 1500
    assert hit_counts.max() * 2000 <= CHUNK_BYTES


def test_lead_values_reuse_materialized_hit_sequence(spark, mixed_dir, plan_of):
    assert "requests.parquet" not in plan_of(
        top_navigation_paths(spark, mixed_dir), "formatted"
    )


def test_capping_sessions_scans_hits_twice(spark, mixed_dir, plan_of, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(plan_of(writer._df, "formatted"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(plan_of(sessions_with_max_length(spark, mixed_dir), "formatted"))
    assert [plan.count("requests.parquet") for plan in plans] == [1, 1, 0]


def test_heavy_hitter_sketches_avoid_single_partition_shuffle(
    spark, mixed_dir, plan_of
):
    for transform in (sketch_in_groups, heavy_hitters):
        plan = plan_of(transform(read_hits(spark, mixed_dir), ["url"], 0.001))
        assert "Exchange hashpartitioning" in plan
        assert "SinglePartition" not in plan
