"""Tests for report queries on small synthetic inputs, checked against hand-computed results."""

from functools import partial
from math import exp, inf, log, nan, sqrt

import pytest

from tallymill.plans.feed import (
    CPU_SECONDS,
    MEMORY_AVAILABLE,
    MEMORY_TOTAL,
    WORKING_SET,
)
from tallymill.queries import metrics, movies, runs
from tests.support import (
    assert_same_rows,
    seconds_after_noon,
    collect_sorted_rows,
    write_table,
)

MIB = 2.0**20
# Cross-entropy loss of one-hot scores over ten classes, for a correct and an incorrect prediction.
HIT, MISS = log(exp(1) + 9) - 1, log(exp(1) + 9)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables."""

    def run_query(query, **tables):
        for table, rows in tables.items():
            write_table(tmp_path / f"{table}.parquet", table, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


@pytest.fixture
def report_on_files(spark, tmp_path):
    """Return a function that runs a query on a metric feed with one file, and thus one split, per list of rows."""

    def run_query(query, *rows_per_file):
        for file_index, rows in enumerate(rows_per_file):
            write_table(
                tmp_path / "metric_samples.parquet" / f"{file_index}.parquet",
                "metric_samples",
                rows,
            )
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def make_movie(**overrides):
    return {"genres": "a", "year": "2000", "rating_score": "5", **overrides}


def sample(metric, second, value, delay=0, instance="n", **labels):
    timestamps = {
        "ts": seconds_after_noon(second),
        "received_at": seconds_after_noon(second + delay),
    }
    return {
        "metric": metric,
        "instance": instance,
        "value": value,
        **timestamps,
        **labels,
    }


def one_hot_scores(digit):
    return [float(candidate == digit) for candidate in range(10)]


def test_country_stats_deduplicate_per_movie_and_weight_by_positive_votes(report):
    rows = [
        make_movie(countries="X/ X /Y", rating_score="8", rating_count="30"),
        make_movie(countries="X/X", rating_score="4", rating_count="10"),
        make_movie(countries="X", rating_score="3", rating_count="-5"),
        make_movie(countries="X", rating_score="abc", rating_count="99"),
        make_movie(countries=" / "),
        make_movie(),
    ]
    expected = [
        ("X", 4, 1, 5.0, 7.0),
        ("Y", 1, 1, 8.0, 8.0),
        ("未知地区", 1, 0, 5.0, None),
    ]
    assert report(movies.country_stats, movies_raw=rows) == expected


def test_genre_growth_is_relative_to_previous_calendar_year(report):
    rows = [
        make_movie(genres="a/a/b"),
        make_movie(year="2001", rating_score="7"),
        make_movie(year="2003"),
        make_movie(year="199?"),
    ]
    assert report(movies.genre_year_trend, movies_raw=rows) == [
        ("a", 2000, 2, 2 / 3, 5.0, 2),
        ("a", 2001, 1, 1.0, 7.0, -1),
        ("a", 2003, 1, 1.0, 5.0, 1),
        ("b", 2000, 1, 1 / 3, 5.0, 1),
    ]


def test_directors_rank_by_votes_then_movie_count_then_name(report):
    votes = {
        "P/P": "10",
        "Q": "4",
        "Q/": "6",
        "R": "10",
        "S": "-50",
        "S ": "11",
        None: "999",
    }
    rows = [
        make_movie(genres="a/a", directors=directors, rating_count=count)
        for directors, count in votes.items()
    ]
    expected = [
        ("a", 1, "S", 2, 11, 5.0),
        ("a", 2, "Q", 2, 10, 5.0),
        ("a", 3, "P", 1, 10, 5.0),
    ]
    assert report(movies.top_directors_per_genre, movies_raw=rows) == expected


def test_genre_top_words_counts_occurrences_and_movies(report):
    rows = [
        make_movie(genres="a/a/b", summary="Sea sea　sky,"),
        make_movie(summary="SEA air"),
        make_movie(),
    ]
    assert report(movies.genre_top_words, movies_raw=rows) == [
        ("a", 1, "sea", 3, 2),
        ("a", 2, "air", 1, 1),
        ("a", 3, "sky,", 1, 1),
        ("b", 1, "sea", 2, 1),
        ("b", 2, "sky,", 1, 1),
    ]


def test_feed_health_at_lateness_and_gap_thresholds(report):
    rows = [
        sample("m", 0, 1.0, delay=600),
        sample("m", 0, 2.0, delay=601, cpu=""),
        *[sample("m", 300, 3.0)] * 2,
        sample("m", 450, nan),
        sample("m", 601, 4.0),
        sample("m", 0, 1.0, cpu="1"),
        sample("m", 0, None, instance="dead"),
    ]
    expected = [("dead", 1, 1, 0, 0, 0, 0, 0), ("n", 7, 1, 1, 2, 4, 1, 1)]
    assert report(metrics.metric_feed_health, metric_samples=rows) == expected


def test_feed_health_detects_duplicates_and_conflicts_across_files(report_on_files):
    first_file_rows = [
        sample("m", 0, 1.0),
        sample("m", 30, 2.0),
        sample("m", 60, nan),
        sample("m", 900, 5.0),
    ]
    second_file_rows = [
        *[sample("m", 0, 1.0, delay=601)] * 2,
        sample("m", 30, 3.0, pod=""),
        sample("m", 60, 4.0),
    ]
    assert report_on_files(
        metrics.metric_feed_health, first_file_rows, second_file_rows, []
    ) == [("n", 8, 1, 2, 1, 4, 1, 1)]


def test_feed_health_counts_rows_with_missing_metric_instance_or_timestamp(
    report_on_files,
):
    rows = [
        sample(None, 0, 1.0),
        sample("", 0, 2.0),
        sample("m", 0, 1.0, instance=None),
    ]
    rows += [
        sample("m", 0, value, instance="timeless", ts=None, received_at=None)
        for value in (1.0, 2.0)
    ]
    expected = [
        ("", 2, 0, 0, 1, 1, 0, 0),
        ("n", 4, 0, 0, 2, 2, 0, 0),
        ("timeless", 4, 0, 0, 0, 1, 1, 0),
    ]
    assert report_on_files(metrics.metric_feed_health, rows, rows) == expected


def test_feed_health_combines_skewed_and_sparse_ranges_of_series(report_on_files):
    """Mix heavily duplicated synthetic samples, one with a null timestamp, into an otherwise sparse series."""
    sparse_rows = [
        sample("m", 0, 1.0),
        sample("m", 900, 4.0),
        sample("m", 600, 3.0, pod=""),
        sample("m", 630, nan),
    ]
    duplicate_rows = [
        sample("m", 600, 2.0, delay=601),
        sample("m", 0, 1.0, ts=None, received_at=None),
    ] * 2000
    assert report_on_files(metrics.metric_feed_health, sparse_rows, duplicate_rows) == [
        ("n", 4004, 1, 2000, 1, 4, 1, 1)
    ]


@pytest.mark.parametrize("copies", [1, 2000])
def test_cpu_mode_breakdown_deduplicates_samples(report_on_files, copies):
    idle_sample = partial(sample, CPU_SECONDS, mode="idle")
    first_file_rows = [
        idle_sample(0, 10.0),
        idle_sample(30, 15.0),
        idle_sample(60, nan),
        idle_sample(3600, 4.0),
        idle_sample(0, 99.0, ts=None),
    ]
    second_file_rows = [
        *[idle_sample(30, 40.0, cpu="")] * copies,
        idle_sample(30, inf),
        idle_sample(1000, 70.0),
        idle_sample(1030, None),
    ]
    missing_mode_rows = [
        sample(CPU_SECONDS, 0, 5.0),
        sample(CPU_SECONDS, 30, 25.0, mode=""),
    ]
    assert report_on_files(
        metrics.cpu_mode_breakdown, first_file_rows, second_file_rows, missing_mode_rows
    ) == [
        ("n", seconds_after_noon(0), "", 20.0, 0, 0.25),
        ("n", seconds_after_noon(0), "idle", 60.0, 0, 0.75),
        ("n", seconds_after_noon(3600), "idle", 4.0, 1, 1.0),
    ]


def test_half_hour_lookback_excludes_window_start(report):
    readings = [(0, 100.0), (1, 1.0), (1, 4.0), (900, 2.0), (1800, inf)]
    (row,) = report(
        metrics.series_last_and_mean,
        metric_samples=[sample("m", *reading) for reading in readings],
    )
    assert row[-4:] == (2, seconds_after_noon(900), 2.0, 3.0)


def test_pod_memory_history_forward_fills_containers_for_five_minutes(report):
    memory_sample = partial(sample, WORKING_SET, container="app")
    rows = [
        memory_sample(0, 200 * MIB, pod="web"),
        memory_sample(1, 100 * MIB, pod="web", instance="m"),
        memory_sample(0, 250 * MIB, pod="db"),
    ]
    rows.append(memory_sample(0, 999 * MIB, pod="db", container=""))
    expected = [
        ("", "db", seconds_after_noon(0), 1, 250.0, "green", 1),
        ("", "web", seconds_after_noon(0), 1, 200.0, "green", 2),
    ]
    for second in range(30, 300, 30):
        expected += [
            ("", "db", seconds_after_noon(second), 1, 250.0, "green", 2),
            ("", "web", seconds_after_noon(second), 2, 300.0, "orange", 1),
        ]
    expected.append(("", "web", seconds_after_noon(300), 1, 100.0, "green", 1))
    assert_same_rows(report(metrics.pod_memory_history, metric_samples=rows), expected)


def test_node_overview_handles_counter_reset_and_includes_stale_nodes(report):
    rows = [
        sample(CPU_SECONDS, *reading, mode="idle")
        for reading in [(0, 0.0), (200, 90.0), (250, 5.0), (300, 25.0)]
    ]
    rows += [
        sample(MEMORY_AVAILABLE, 100, 9.0),
        sample(MEMORY_AVAILABLE, 200, 4.0),
        sample(MEMORY_TOTAL, 10, 10.0),
    ]
    rows += [
        sample(WORKING_SET, 290, 3 * MIB, pod="web", container=name)
        for name in ("app", "side", "")
    ]
    rows.append(sample(MEMORY_TOTAL, 0, 1.0, instance="silent"))
    expected = [("n", 75.0, 60.0, 1, 6.0), ("silent", None, None, 0, 0.0)]
    assert report(metrics.node_overview, metric_samples=rows) == expected


@pytest.fixture
def run_report(report):
    """Bind ``report`` to three runs: run 1 has two workers, run 2 diverges on one worker, and run 3 has no logs."""
    tied_scores = [0.0] * 10
    truncated_scores = [1.0] * 9
    return partial(
        report,
        training_runs=[
            (1, "ddp", 2, 2, 8, 0.1),
            (2, "single", 1, 1, 8, 0.1),
            (3, "single", 1, 1, 4, 0.1),
        ],
        digit_images=[
            (10, "test", None, 3),
            (11, "test", None, 3),
            (12, "test", None, 0),
            (13, "test", None, None),
        ],
        digit_scores=[
            *[(1, 10, one_hot_scores(3))] * 2,
            (1, 11, one_hot_scores(5)),
            (1, 12, truncated_scores),
            (1, 13, tied_scores),
            (1, 99, tied_scores),
            (2, 12, tied_scores),
        ],
        batch_losses=[
            *[(1, 1, 0, 0, 8, 2.0, 1.0)] * 2,
            (1, 1, 0, 1, 2, 1.0, 0.5),
            (1, 1, 1, 0, 10, 3.0, 4.0),
            (1, 2, 0, 0, 8, 0.5, None),
            (1, 2, 0, 1, 4, None, 0.5),
            (2, 1, 0, 0, 8, nan, 2.0),
        ],
    )


def test_predictions_and_accuracy_skip_invalid_scores_and_missing_labels(run_report):
    predictions = [
        (1, 10, 3, 3, True, HIT),
        (1, 11, 3, 5, False, MISS),
        (2, 12, 0, 0, True, log(10)),
    ]
    assert_same_rows(run_report(runs.score_predictions), predictions)
    accuracies = [
        (1, 2, 3, 1, 0.5, (HIT + MISS) / 2),
        (2, 1, 0, 1, 1.0, log(10)),
        (3, 0, 0, 0, 0.0, None),
    ]
    assert_same_rows(run_report(runs.run_accuracy), accuracies)


def test_confusion_matrix_includes_zero_count_cells(run_report):
    cells = run_report(runs.mode_confusion_matrix)
    nonzero_cells = [
        ("ddp", 3, 3, 1, 0.5),
        ("ddp", 3, 5, 1, 0.5),
        ("single", 0, 0, 1, 1.0),
    ]
    assert (
        len(cells) == 200
        and [cell for cell in cells if cell[3:] != (0, 0.0)] == nonzero_cells
    )


def test_losses_are_weighted_by_sample_count(run_report):
    expected = [
        (1, 1, 0, 2, 10, 1.8, 2.4),
        (1, 1, 1, 1, 10, 3.0, 2.4),
        (1, 2, 0, 2, 8, 0.5, 0.5),
        (2, 1, 0, 1, 8, None, None),
    ]
    assert_same_rows(run_report(runs.epoch_mean_loss), expected)


def test_run_results_have_one_row_per_configured_worker(run_report):
    assert run_report(runs.run_result_report) == [
        (1, 0, "ddp", 2, 2.0, 0.5, 2, 0.5),
        (1, 1, "ddp", 1, 4.0, 3.0, None, None),
        (2, 0, "single", 1, 2.0, None, 1, 1.0),
        (3, 0, "single", 0, 0.0, 0.0, 0, 0.0),
    ]


def test_training_speedup_uses_slowest_worker_duration(run_report):
    assert run_report(runs.training_speedup) == [
        (8, 1, 1, 4.0, 1.0),
        (8, 2, 1, 6.0, 1.5),
    ]
