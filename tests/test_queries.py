"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from tallymill.queries import (
    metrics,
    metrics_sql,
    movies,
    movies_sql,
    runs,
    runs_sql,
    visits,
    visits_sql,
    words,
    words_sql,
)
from tallymill.session import overridden
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    words.word_frequencies: words_sql.WORD_FREQUENCIES,
    movies.movie_schema_report: movies_sql.SCHEMA_REPORT,
    movies.movie_missing_profile: movies_sql.MISSING_PROFILE,
    movies.movie_clean_counts: movies_sql.CLEAN_COUNTS,
    movies.movie_clean_rows: movies_sql.CLEANED_ROWS,
    movies.movie_nonnull_counts: movies_sql.NONNULL_COUNTS,
    movies.movie_numeric_summary: movies_sql.NUMERIC_SUMMARY,
    movies.movie_conversion_faults: movies_sql.CONVERSION_ERRORS,
    movies.movie_file_quality: movies_sql.FILE_QUALITY,
    movies.movie_csv_export: movies_sql.EXPORTED_ROWS,
    movies.movie_genre_rows: movies_sql.GENRE_ROWS,
    movies.largest_genres: movies_sql.LARGEST_GENRES,
    movies.top_rated_movies: movies_sql.TOP_RATED,
    movies.yearly_rating_trend: movies_sql.YEARLY_TREND,
    movies.top_movies_per_genre: movies_sql.TOP_PER_GENRE,
    movies.country_stats: movies_sql.COUNTRY_STATS,
    movies.genre_year_trend: movies_sql.GENRE_YEAR_TREND,
    movies.top_directors_per_genre: movies_sql.TOP_DIRECTORS,
    movies.genre_top_words: movies_sql.TOP_SUMMARY_WORDS,
    movies.genre_rule_comparison: movies_sql.RULE_COMPARISON,
    metrics.metric_missing_profile: metrics_sql.MISSING_PROFILE,
    metrics.metric_feed_health: metrics_sql.FEED_HEALTH,
    metrics.series_last_and_mean: metrics_sql.LATEST_AND_MEAN,
    metrics.cpu_counter_rate: metrics_sql.CPU_RATES,
    metrics.node_cpu_utilisation: metrics_sql.CPU_UTILISATION,
    metrics.node_memory_utilisation: metrics_sql.MEMORY_UTILISATION,
    metrics.cpu_mode_breakdown: metrics_sql.CPU_MODE_BREAKDOWN,
    metrics.cpu_pressure_episodes: metrics_sql.CPU_PRESSURE_EPISODES,
    metrics.top_pods_by_memory: metrics_sql.TOP_PODS,
    metrics.pod_memory_history: metrics_sql.POD_MEMORY_HISTORY,
    metrics.container_memory_windows: metrics_sql.CONTAINER_WINDOWS,
    metrics.node_overview: metrics_sql.NODE_OVERVIEW,
    metrics.dashboard_node_points: metrics_sql.NODE_POINTS,
    metrics.dashboard_legends: metrics_sql.DASHBOARD_LEGENDS,
    visits.visit_running_count: visits_sql.RUNNING_COUNTS,
    visits.visit_hourly_counts: visits_sql.HOURLY_COUNTS,
    runs.score_predictions: runs_sql.PREDICTIONS,
    runs.run_accuracy: runs_sql.RUN_ACCURACY,
    runs.mode_confusion_matrix: runs_sql.CONFUSION_BY_MODE,
    runs.epoch_mean_loss: runs_sql.EPOCH_LOSSES,
    runs.run_result_report: runs_sql.RUN_RESULTS,
    runs.training_speedup: runs_sql.TRAINING_SPEEDUP,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_data_with_many_partitions(spark, awkward_dir, query):
    cluster_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with overridden(spark, cluster_settings):
        assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
