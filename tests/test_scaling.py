"""Tests for performance and correctness at cluster scale: physical plans, data skew and executor loss."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, lit, sequence
from tallymill.operators.partitioning import (
    ROWS_PER_TASK,
    detect_key_skew,
    partitions_for_rows,
)
from tallymill.operators.ranking import with_row_number
from tallymill.operators.timeseries import evaluate_instant
from tallymill.plans.feed import CPU_SECONDS, WORKING_SET
from tallymill.queries import metrics, movies, runs, visits, words
from tallymill.session import overridden
from tallymill.sources.digits import load_digits
from tallymill.sources.tables import read_table, table_path
from tallymill.sources.versioned import VersionedTable
from tests.support import (
    simulate_executor_loss,
    measure_max_task_shuffle_rows,
    get_executed_plan,
    collect_sorted_rows,
    collect_task_metrics,
)
from tests.test_queries import REFERENCE_SQL

SHUFFLE_PARTITIONS = 16
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": str(SHUFFLE_PARTITIONS),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
QUERIES_WITHOUT_REFERENCE_SQL = [
    words.approx_vocabulary_size,
    movies.approx_genre_quantiles,
    metrics.approx_container_memory_quantiles,
]


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with overridden(spark, CLUSTER_SETTINGS):
        yield


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    "query", [*REFERENCE_SQL, *QUERIES_WITHOUT_REFERENCE_SQL], ids=name_of
)
def test_plans_avoid_cross_joins_and_single_partition_bottlenecks(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1", plan
    )
    # A single-partition exchange may receive at most one aggregated row per input partition or sorted range.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[(_range#\d+)?\]", child_node)


def test_feed_health_scans_input_once(spark, awkward_dir):
    assert (
        get_executed_plan(metrics.metric_feed_health(spark, awkward_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_feed_health_scan_tasks_use_no_execution_memory(spark, data_dir):
    tasks = collect_task_metrics(
        spark, lambda: metrics.metric_feed_health(spark, data_dir).toArrow()
    )
    assert {
        task.peakExecutionMemory()
        for task in tasks
        if task.inputMetrics().recordsRead()
    } == {0}


def test_feed_health_task_count_scales_with_row_count(spark, tmp_path):
    columns = (
        "'m' AS metric",
        "'n' AS instance",
        "timestamp_seconds(30 * id) AS ts",
        "double(id) AS value",
    )
    spark.range(2 * ROWS_PER_TASK).selectExpr(*columns).write.parquet(
        table_path(str(tmp_path), "metric_samples")
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        health_df = metrics.metric_feed_health(spark, str(tmp_path))
        assert (
            measure_max_task_shuffle_rows(spark, health_df.toArrow)
            < 1.1 * ROWS_PER_TASK
        )


def test_feed_health_distributes_single_series_burst_across_tasks(spark, tmp_path):
    """Use a synthetic burst of one sample per millisecond for twenty seconds."""
    columns = (
        "'m' AS metric",
        "'n' AS instance",
        "timestamp_millis(id) AS ts",
        "double(id) AS value",
    )
    spark.range(20_000).selectExpr(*columns).write.parquet(
        table_path(str(tmp_path), "metric_samples")
    )
    health_df = metrics.metric_feed_health(spark, str(tmp_path))
    actual = []
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: actual.extend(collect_sorted_rows(health_df))
        )
        < 2500
    )
    assert actual == [("n", 20_000, 0, 0, 1, 20_000, 0, 0)]


@pytest.mark.parametrize(
    ("task_loads", "partitions"),
    [(0, SHUFFLE_PARTITIONS), (40, 40), (400, 200), (900, 300)],
)
def test_partition_count_scales_with_row_count(spark, task_loads, partitions):
    assert partitions_for_rows(spark, task_loads * ROWS_PER_TASK) == partitions


def test_cpu_rates_shuffle_samples_once(spark, data_dir):
    plan = get_executed_plan(metrics.cpu_counter_rate(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)


def test_cpu_mode_breakdown_shuffles_samples_once(spark, data_dir):
    cpu_sample_count = (
        read_table(spark, data_dir, "metric_samples")
        .filter(col("metric") == CPU_SECONDS)
        .count()
    )
    tasks = collect_task_metrics(
        spark, lambda: metrics.cpu_mode_breakdown(spark, data_dir).toArrow()
    )
    assert (
        0
        < sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < 1.5 * cpu_sample_count
    )


@pytest.mark.parametrize("sketched", [False, True])
def test_detect_key_skew_identifies_hot_keys(spark, sketched):
    df = spark.range(100_000).selectExpr("id", "if(id % 5 = 0, null, id) AS key")
    row_count, has_hot_id = detect_key_skew(df, ["id"], sketched)
    assert row_count == 100_000 and df.filter(has_hot_id).isEmpty()
    _, has_hot_key = detect_key_skew(df, ["key"], sketched)
    non_skewed_df = df.filter(~has_hot_key)
    assert (
        non_skewed_df.filter("key IS NULL").isEmpty() and non_skewed_df.count() > 79_000
    )


def test_aqe_does_not_over_coalesce_highly_compressed_samples(spark, data_dir):
    mean_partition_rows = (
        read_table(spark, data_dir, "metric_samples").count() / SHUFFLE_PARTITIONS
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        rates_df = metrics.cpu_counter_rate(spark, data_dir)
        assert (
            0
            < measure_max_task_shuffle_rows(spark, rates_df.toArrow)
            < mean_partition_rows
        )


def test_pod_memory_history_joins_top_pods_without_shuffle(spark, awkward_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "Exchange hashpartitioning" not in get_executed_plan(
            metrics.pod_memory_history(spark, awkward_dir)
        )


def test_large_image_limit_is_pushed_down_as_filter(spark, data_root):
    limited_df = load_digits(
        spark, table_path(f"{data_root}/sf0.1", "digit_images"), limit_train=5000
    ).images
    assert "Exchange" not in get_executed_plan(
        limited_df
    ) and "LessThanOrEqual(image_id" in get_executed_plan(limited_df)
    assert limited_df.filter("split_name = 'train'").count() == 5000


def test_versioned_table_pushes_down_key_filter(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    for version in (0, 1):
        table.write(spark.range(3), version)
    assert "GreaterThan(id,1)" in get_executed_plan(table.read().filter("id > 1"))


@pytest.fixture(scope="module")
def hot_dir(spark, data_dir, tmp_path_factory):
    """Write skewed sample tables: all rows share one key, and duplicates of a few rows add about 50% more."""
    output_dir = str(tmp_path_factory.mktemp("hot"))
    valid_sample_filter = f"value > 0 and (metric = '{CPU_SECONDS}' and mode = 'idle' or metric = '{WORKING_SET}')"
    hot_node_columns = {
        "cpu": concat("instance", "cpu"),
        "pod": concat("instance", "pod"),
        "instance": lit("hot"),
    }
    for table, hot_key_columns, duplicate_filter in (
        ("metric_samples", hot_node_columns, valid_sample_filter),
        (
            "movies_raw",
            {"genres": lit("hot")},
            "year is not null and rating_score is not null",
        ),
        ("visits", {"counter_key": lit("hot")}, "true"),
        ("visit_counters", {}, "false"),
        ("text_lines", {"file_name": lit("hot")}, "line_text <> ''"),
        (
            "batch_losses",
            {"batch_no": F.hash("run_id", "batch_no"), "run_id": lit(1).cast("bigint")},
            "true",
        ),
    ):
        df = read_table(spark, data_dir, table).withColumns(hot_key_columns)
        originals_df = (
            df.filter(duplicate_filter)
            .dropDuplicates(["metric"] if "metric" in df.columns else None)
            .limit(2)
        )
        duplicates_df = originals_df.withColumn(
            "copy", explode(sequence(lit(0), lit(df.count() // 4)))
        ).drop("copy")
        df.unionByName(duplicates_df).repartition(4).write.parquet(
            table_path(output_dir, table)
        )
    return output_dir


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (metrics.cpu_counter_rate, "metric_samples"),
        (metrics.node_cpu_utilisation, "metric_samples"),
        (metrics.cpu_mode_breakdown, "metric_samples"),
        (metrics.pod_memory_history, "metric_samples"),
        (metrics.metric_feed_health, "metric_samples"),
        (movies.top_movies_per_genre, "movies_raw"),
        (movies.top_directors_per_genre, "movies_raw"),
        (movies.approx_genre_quantiles, "movies_raw"),
        (visits.visit_running_count, "visits"),
        (visits.visit_hourly_counts, "visits"),
        (words.approx_vocabulary_size, "text_lines"),
        (runs.epoch_mean_loss, "batch_losses"),
    ],
    ids=name_of,
)
def test_hot_keys_and_duplicates_do_not_cause_task_skew(spark, hot_dir, query, table):
    mean_partition_rows = read_table(spark, hot_dir, table).count() / SHUFFLE_PARTITIONS
    assert (
        0
        < measure_max_task_shuffle_rows(spark, lambda: query(spark, hot_dir).toArrow())
        < 2.5 * mean_partition_rows
    )


def test_dense_series_lookback_is_distributed_across_tasks(spark):
    """Use a counter sampled every 20 ms for five minutes that increments by one and periodically resets to 1."""
    columns = (
        "'a' AS host",
        "timestamp_millis(20 * id) AS ts",
        "double(id % 1000 + 1) AS value",
    )
    readings_df = evaluate_instant(spark.range(15_000).selectExpr(*columns), ["host"])
    actual = []
    assert (
        measure_max_task_shuffle_rows(
            spark,
            lambda: actual.extend(collect_sorted_rows(readings_df, "value", "rate")),
        )
        < 5000
    )
    assert actual == [(1000.0, pytest.approx(50))]


def test_row_numbers_are_correct_after_executor_loss(spark):
    numbered_df = with_row_number(
        spark.range(5000).repartition(7), [], [desc("id")], "n"
    )
    simulate_executor_loss(spark)
    assert collect_sorted_rows(numbered_df) == [(i, 5000 - i) for i in range(5000)]
