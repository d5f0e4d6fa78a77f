"""Reports on the logs of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import runs
from tallymill.sources.tables import read_table


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction and cross-entropy loss for each run and scored image."""
    return runs.compute_predictions(
        *_read_tables(spark, data_dir, "digit_scores", "digit_images")
    )


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and mean evaluation loss of each run."""
    return runs.compute_run_accuracy(
        *_read_tables(spark, data_dir, "training_runs", "digit_scores", "digit_images")
    )


def mode_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digit confusion matrices for single-worker and data-parallel runs."""
    return runs.compute_confusion_by_mode(
        *_read_tables(spark, data_dir, "training_runs", "digit_scores", "digit_images")
    )


def epoch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's mean training loss per worker and across all workers."""
    return runs.compute_epoch_losses(read_table(spark, data_dir, "batch_losses"))


def run_result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last epoch, training time, final loss and accuracy per run and worker."""
    return runs.build_run_results(
        *_read_tables(
            spark,
            data_dir,
            "training_runs",
            "batch_losses",
            "digit_scores",
            "digit_images",
        )
    )


def training_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the throughput of data-parallel runs with single-worker runs of the same batch size."""
    return runs.compute_training_speedup(
        *_read_tables(spark, data_dir, "training_runs", "batch_losses")
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
