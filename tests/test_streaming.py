"""Tests that streaming jobs match batch results across restarts and crashes between a write and its commit."""

import logging
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.operators.cleaning import clean
from tallymill.plans import nodes, pods
from tallymill.plans import movies as movie_plans
from tallymill.plans.catalogue import LENIENT_RULES
from tallymill.plans.feed import (
    CPU_SECONDS,
    MAX_LATENESS,
    MEMORY_AVAILABLE,
    MEMORY_TOTAL,
    WORKING_SET,
    is_late,
)
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming import metrics, movies, visits, words
from tallymill.streaming.runner import StreamConfig
from tests import awkward
from tests.support import (
    MOVIE_HEADER,
    assert_same_rows,
    seconds_after_noon,
    make_df,
    collect_sorted_rows,
    write_files,
    write_table,
)

TABLES = awkward.generate_tables()


@pytest.fixture
def config(tmp_path):
    return StreamConfig(
        *[str(tmp_path / name) for name in ("inbox", "table", "progress")],
        state_partitions=2,
    )


@pytest.fixture
def saved_path(tmp_path):
    write_table(
        tmp_path / "saved" / "counters.parquet",
        "visit_counters",
        TABLES["visit_counters"],
    )
    return str(tmp_path / "saved")


@pytest.fixture
def replay(spark, config, tmp_path, monkeypatch):
    """Return a helper that runs a job once per input batch, crashing the second run after its first write and restarting it."""
    for module in (metrics, movies, visits, words):
        monkeypatch.setattr(module, "SNAPSHOT_EVERY", 2)
    original_write = VersionedTable.write

    def write_then_fail(table, df, version):
        original_write(table, df, version)
        raise RuntimeError("made-up crash")

    def run_batches(job, batches, table_name=None):
        for batch_index, batch in enumerate(batches):
            if table_name:
                write_table(
                    tmp_path / "inbox" / f"{batch_index}.parquet", table_name, batch
                )
            else:
                write_files(tmp_path / "inbox", batch)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(VersionedTable, "write", write_then_fail)
                    job(spark, config).awaitTermination()
            job(spark, config).awaitTermination()

    return run_batches


def split_into_batches(rows, num_batches):
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def sample(metric, second, value, received=None, **labels):
    timestamps = {
        "ts": seconds_after_noon(second),
        "received_at": seconds_after_noon(second if received is None else received),
    }
    return {"metric": metric, "instance": "n", "value": value, **timestamps, **labels}


def test_word_counts_accumulate_across_batches(spark, config, replay):
    texts = ["Spark spark\n\ncloud", "CLOUD\u3000native", "", "spark"]
    replay(
        words.stream_word_counts,
        [{f"{batch_index}.txt": text} for batch_index, text in enumerate(texts)],
    )
    table = words.word_count_table(spark, config.table_path)
    assert collect_sorted_rows(table.read(as_of=0)) == [("cloud", 1), ("spark", 2)]
    assert collect_sorted_rows(table.read()) == [
        ("cloud", 2),
        ("native", 1),
        ("spark", 3),
    ]


def test_cleaned_movies_are_appended_exactly_once(spark, config, replay, caplog):
    csv_text = f'{MOVIE_HEADER}\r\n1,"two\nlines",,a,7.5,2001.0,,,,,\r\n2,no genre,,,7.5,2001,,,,,\r\n'
    with caplog.at_level(logging.INFO, "tallymill"):
        replay(
            movies.stream_movie_clean,
            [{"x-1.csv": csv_text}, {"x-2.csv": csv_text}, {"x-3.csv": ""}],
        )
    cleaned_df = movies.cleaned_movie_table(spark, config.table_path).read()
    assert collect_sorted_rows(cleaned_df, "file_id", "title", "year", "summary") == [
        (n, "two\nlines", 2001, "暂无简介") for n in (1, 2)
    ]
    assert "batch=1 rows_before=2 rows_after=1 rows_removed=1" in caplog.text
    assert "batch=2 rows_before=0 rows_after=0 rows_removed=0" in caplog.text


def test_genre_stats_match_batch_result(spark, config, replay):
    replay(
        movies.stream_genre_stats,
        split_into_batches(TABLES["movies_raw"], 3),
        "movies_raw",
    )
    expected_df = movie_plans.compute_genre_stats(
        clean(make_df(spark, "movies_raw", TABLES["movies_raw"]), LENIENT_RULES)
    )
    assert_same_rows(
        collect_sorted_rows(movies.genre_stats_table(spark, config.table_path).read()),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    ("job", "table", "batch_plan"),
    [
        (
            metrics.stream_gauge_windows,
            metrics.gauge_window_table,
            pods.container_windows,
        ),
        (
            metrics.stream_cpu_utilisation,
            metrics.cpu_point_table,
            nodes.cpu_utilisation,
        ),
        (
            metrics.stream_memory_utilisation,
            metrics.memory_point_table,
            nodes.memory_utilisation,
        ),
    ],
)
def test_windowed_metrics_match_batch_result_excluding_late_rows(
    spark, config, replay, job, table, batch_plan
):
    rows = sorted(TABLES["metric_samples"], key=lambda row: row["received_at"])
    replay(job, split_into_batches(rows, 7), "metric_samples")
    expected_df = batch_plan(make_df(spark, "metric_samples", rows).filter(~is_late()))
    output_table = table(spark, config.table_path)
    last_received_at = rows[-1]["received_at"]
    assert_same_rows(
        collect_sorted_rows(output_table.read()), collect_sorted_rows(expected_df)
    )

    state_table = VersionedTable(spark, f"{config.progress_path}/recent_samples")
    assert state_table.read().count() < sum(
        state_table.changes(batch_id).count() for batch_id in range(7)
    )
    watermark = last_received_at - MAX_LATENESS
    assert_same_rows(
        collect_sorted_rows(output_table.read(since=watermark)),
        collect_sorted_rows(
            expected_df.filter(expected_df[output_table.time] >= watermark)
        ),
    )
    assert any("/closed/" in file for file in output_table.read().inputFiles())
    assert (
        len(
            {
                file.rsplit("/", 1)[0]
                for file in output_table.read(since=watermark).inputFiles()
            }
        )
        <= 3
    )


def test_sample_updates_ten_windows_and_out_of_order_file_is_logged(
    spark, config, replay, caplog
):
    make_memory_sample = partial(
        sample, WORKING_SET, value=1.0, pod="web", container="app"
    )
    batches = [
        [make_memory_sample(second) for second in range(0, 1000, 30)],
        [make_memory_sample(1010)],
        [make_memory_sample(5)],
    ]
    replay(metrics.stream_gauge_windows, batches, "metric_samples")
    output_table = VersionedTable(spark, config.table_path)
    assert collect_sorted_rows(output_table.changes(1), "eval_ts") == [
        (seconds_after_noon(second),) for second in range(1020, 1320, 30)
    ]
    assert (
        output_table.changes(2).isEmpty()
        and "1 samples came out of order" in caplog.text
    )


def test_clock_skew_does_not_mark_other_samples_late(spark, config, replay):
    batches = [
        [
            sample(MEMORY_AVAILABLE, 0, 25.0),
            sample(MEMORY_TOTAL, 86_400, 1.0, received=600),
        ],
        [sample(MEMORY_TOTAL, 600, 1.0)],
        [
            sample(MEMORY_TOTAL, 0, 100.0, received=600),
            sample(MEMORY_AVAILABLE, 0, 99.0, received=601),
        ],
    ]
    replay(metrics.stream_memory_utilisation, batches, "metric_samples")
    points_df = metrics.memory_point_table(spark, config.table_path).read()
    assert collect_sorted_rows(points_df) == [
        ("n", seconds_after_noon(0), 25.0, 100.0, 75.0, "orange")
    ]


def test_delayed_cpu_sample_is_averaged_with_on_time_samples(spark, config, replay):
    make_idle_sample = partial(sample, CPU_SECONDS, mode="idle")
    batches = [
        [
            make_idle_sample(0, 0.0, cpu="0"),
            make_idle_sample(0, 0.0, cpu="1"),
            make_idle_sample(30, 30.0, cpu="0"),
        ],
        [make_idle_sample(630, 630.0, cpu="0")],
        [make_idle_sample(30, 0.0, received=630, cpu="1")],
    ]
    replay(metrics.stream_cpu_utilisation, batches, "metric_samples")
    table = metrics.cpu_point_table(spark, config.table_path)
    assert collect_sorted_rows(table.read(as_of=1))[0] == (
        "n",
        seconds_after_noon(30),
        1,
        0.0,
        "green",
    )
    assert collect_sorted_rows(table.read()) == [
        ("n", seconds_after_noon(second), 2, 50.0, "green")
        for second in range(30, 300, 30)
    ]


def test_older_sample_does_not_overwrite_newer_sample(spark, config, replay):
    def make_memory_sample(pod, second, mib, container="app"):
        return sample(
            WORKING_SET,
            second,
            mib * 2.0**20,
            received=9999,
            pod=pod,
            container=container,
        )

    batches = [
        [make_memory_sample("gone", 0, 900), make_memory_sample("web", 200, 100)],
        [
            make_memory_sample("web", 100, 800),
            make_memory_sample("web", 100, 200, "side"),
            make_memory_sample("web", 900, float("nan")),
        ],
        [make_memory_sample("db", 300, 600), make_memory_sample("db", 300, 5)],
    ]
    replay(metrics.stream_top_pods, batches, "metric_samples")
    table = metrics.top_pod_table(spark, config.table_path)
    assert collect_sorted_rows(table.read(as_of=0), "place", "pod") == [
        (1, "gone"),
        (2, "web"),
    ]
    assert collect_sorted_rows(table.read()) == [
        (1, "", "db", 600.0, "red"),
        (2, "", "web", 300.0, "orange"),
    ]


def test_visit_counters_count_each_visit_once_in_any_order(
    spark, config, replay, saved_path
):
    replay(
        partial(visits.stream_visit_counters, saved_path=saved_path),
        split_into_batches(TABLES["visits"], 3),
        "visits",
    )
    saved_counts = Counter(dict(TABLES["visit_counters"]))
    new_counts = Counter(
        key for _, key, _, _ in set(TABLES["visits"]) if key is not None
    )
    expected = [
        (key, new_counts[key], saved_counts[key] + new_counts[key])
        for key in {*saved_counts, *new_counts}
    ]
    assert_same_rows(
        collect_sorted_rows(visits.counter_table(spark, config.table_path).read()),
        expected,
    )


@pytest.mark.parametrize("from_saved", [True, False])
def test_visit_numbers_are_consecutive(spark, config, replay, saved_path, from_saved):
    sorted_visits = sorted(TABLES["visits"], key=lambda visit: (visit[3], visit[0]))
    counters = Counter(dict(TABLES["visit_counters"] if from_saved else ()))
    expected = {}
    for visit_id, key, _, _ in sorted_visits:
        if key is not None and visit_id not in expected:
            counters[key] += 1
            expected[visit_id] = (visit_id, key, counters[key])
    job = partial(
        visits.stream_visit_numbers, saved_path=saved_path if from_saved else None
    )
    replay(job, [*split_into_batches(sorted_visits, 3), sorted_visits], "visits")
    assert_same_rows(
        collect_sorted_rows(
            visits.numbered_visit_table(spark, config.table_path).read()
        ),
        expected.values(),
    )


def test_saved_counters_are_loaded_once_from_single_file(spark, config, tmp_path):
    for batch_index in range(2):
        counters_path = write_table(
            tmp_path / "saved.parquet",
            "visit_counters",
            [("home", 100 + batch_index), ("idle", 7)],
        )
        write_table(
            tmp_path / "inbox" / f"{batch_index}.parquet",
            "visits",
            [(batch_index, "home", seconds_after_noon(0), seconds_after_noon(0))],
        )
        visits.stream_visit_counters(spark, config, counters_path).awaitTermination()
    assert collect_sorted_rows(
        visits.counter_table(spark, config.table_path).read()
    ) == [("home", 2, 102), ("idle", 0, 7)]


def test_visit_arriving_days_late_is_numbered_exactly_once(spark, config, replay):
    older_visit = (1, "home", seconds_after_noon(0), seconds_after_noon(0))
    newer_visit = (2, "home", seconds_after_noon(10**6), seconds_after_noon(10**6))
    replay(
        visits.stream_visit_numbers,
        [[newer_visit], [newer_visit], [older_visit], [older_visit]],
        "visits",
    )
    assert collect_sorted_rows(
        visits.numbered_visit_table(spark, config.table_path).read()
    ) == [(1, "home", 2), (2, "home", 1)]


def test_resuming_table_with_different_checkpoint_raises(
    spark, config, replay, tmp_path
):
    replay(words.stream_word_counts, [{"a.txt": "word"}])
    with pytest.raises(ValueError, match="was not written with the progress"):
        words.stream_word_counts(
            spark,
            StreamConfig(config.input_path, config.table_path, str(tmp_path / "fresh")),
        )


def test_running_query_processes_files_and_preserves_session_conf(
    spark, config, tmp_path
):
    write_files(tmp_path / "inbox", {"a.txt": "one", "b.txt": "one"})
    rate_limited_config = StreamConfig(
        config.input_path,
        config.table_path,
        config.progress_path,
        "100 milliseconds",
        1,
        2,
    )
    original_conf = spark.conf.getAll
    query = words.stream_word_counts(spark, rate_limited_config)
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
    finally:
        query.stop()
    table = words.word_count_table(spark, config.table_path)
    assert (table.latest_version(), collect_sorted_rows(table.read())) == (
        1,
        [("one", 2)],
    )
