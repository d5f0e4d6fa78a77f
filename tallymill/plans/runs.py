"""Evaluation of past training runs from their logs: losses per batch and class scores per image.

Both logs may contain exact duplicate rows, which are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    forall,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.functions.numbers import is_finite, safe_divide
from tallymill.functions.scores import cross_entropy, predicted_class
from tallymill.plans.digits import has_label
from tallymill.sources.digits import CLASS_COUNT

WORKER_KEYS = ("run_id", "worker_rank")


def compute_predictions(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compute the prediction and loss per run and image with a valid label and a finite score for every class."""
    return _evaluate_scores(scores, images).filter(col("is_correct").isNotNull())


def compute_run_accuracy(
    runs: DataFrame, scores: DataFrame, images: DataFrame
) -> DataFrame:
    """Compute each run's accuracy, mean loss and counts of evaluated, skipped and correctly classified images."""
    run_metrics = (
        _evaluate_scores(scores, images)
        .groupBy("run_id")
        .agg(
            count("is_correct").alias("sample_count"),
            count_if(col("is_correct").isNull()).alias("skipped_count"),
            count_if("is_correct").alias("correct_count"),
            avg(col("is_correct").cast("int")).alias("accuracy"),
            avg("loss").alias("mean_loss"),
        )
    )
    all_runs = runs.select("run_id").join(run_metrics, "run_id", "left")
    return all_runs.fillna(
        0, ["sample_count", "skipped_count", "correct_count", "accuracy"]
    )


def compute_confusion_by_mode(
    runs: DataFrame, scores: DataFrame, images: DataFrame
) -> DataFrame:
    """Compute a dense confusion matrix per ``run_mode``, with each cell's share of its label total."""
    cell_keys = ("run_mode", "label", "predicted")
    classes = sequence(lit(0), lit(CLASS_COUNT - 1))
    zero_cells = (
        runs.select("run_mode")
        .distinct()
        .withColumn("label", explode(classes))
        .withColumn("predicted", explode(classes))
        .withColumn("count", lit(0))
    )
    # Pre-aggregate so the join sees at most 100 rows per run, regardless of how many images a run scored.
    run_counts = (
        compute_predictions(scores, images)
        .groupBy("run_id", "label", "predicted")
        .count()
    )
    observed_cells = run_counts.join(runs, "run_id").select(*cell_keys, "count")
    label_total = F.sum("pair_count").over(Window.partitionBy("run_mode", "label"))
    return (
        observed_cells.unionByName(zero_cells)
        .groupBy(*cell_keys)
        .agg(F.sum("count").alias("pair_count"))
        .withColumn("label_share", safe_divide(col("pair_count"), label_total))
    )


def compute_epoch_losses(batches: DataFrame) -> DataFrame:
    """Compute each epoch's sample-weighted loss per worker and across workers, or null if a batch loss diverged."""
    epoch_window = Window.partitionBy("run_id", "epoch_no")
    loss_columns = [
        col(name) for name in ("loss_sum", "samples_seen", "diverged_count")
    ]
    return _aggregate_worker_epochs(batches).select(
        "run_id",
        "epoch_no",
        "worker_rank",
        "batch_count",
        "samples_seen",
        _mean_loss(*loss_columns).alias("mean_loss"),
        _mean_loss(
            *[F.sum(column).over(epoch_window) for column in loss_columns]
        ).alias("epoch_loss"),
    )


def build_run_results(
    runs: DataFrame, batches: DataFrame, scores: DataFrame, images: DataFrame
) -> DataFrame:
    """Build one summary row per run and configured worker. Evaluation metrics are reported on rank 0 only."""
    mean_loss = _mean_loss(col("loss_sum"), col("samples_seen"), col("diverged_count"))
    train_metrics = (
        _aggregate_worker_epochs(batches)
        .groupBy(*WORKER_KEYS)
        .agg(
            F.max("epoch_no").alias("last_epoch"),
            F.sum("seconds").alias("train_seconds"),
            max_by(mean_loss, "epoch_no").alias("final_loss"),
        )
    )
    eval_metrics = (
        compute_predictions(scores, images)
        .groupBy("run_id")
        .agg(
            count("*").alias("eval_samples"),
            avg(col("is_correct").cast("int")).alias("accuracy"),
        )
    )
    workers = (
        runs.filter(col("world_size") > 0)
        .join(eval_metrics, "run_id", "left")
        .withColumn("worker_rank", explode(sequence(lit(0), col("world_size") - 1)))
        .join(train_metrics, list(WORKER_KEYS), "left")
    )
    is_rank_zero = col("worker_rank") == 0
    return workers.select(
        *WORKER_KEYS,
        "run_mode",
        zeroifnull("last_epoch").alias("last_epoch"),
        zeroifnull("train_seconds").alias("train_seconds"),
        when(col("last_epoch").isNull(), 0.0)
        .otherwise(col("final_loss"))
        .alias("final_loss"),
        when(is_rank_zero, zeroifnull("eval_samples")).alias("eval_samples"),
        when(is_rank_zero, zeroifnull("accuracy")).alias("accuracy"),
    )


def compute_training_speedup(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute samples per second by batch size and worker count, and the speedup over a single worker.

    Workers run in parallel, so a run's duration is that of its slowest worker.
    """
    seconds = col("step_seconds")
    run_totals = (
        batches.filter(is_finite(seconds) & (seconds > 0))
        .drop("loss")
        .distinct()
        .groupBy(*WORKER_KEYS)
        .agg(F.sum("sample_count").alias("samples"), F.sum(seconds).alias("seconds"))
        .groupBy("run_id")
        .agg(F.sum("samples").alias("samples"), F.max("seconds").alias("seconds"))
    )
    throughput = col("samples_per_second")
    baseline_throughput = F.max(when(col("world_size") == 1, throughput)).over(
        Window.partitionBy("batch_size")
    )
    return (
        run_totals.join(runs, "run_id")
        .groupBy("batch_size", "world_size")
        .agg(
            count("*").alias("run_count"),
            (F.sum("samples") / F.sum("seconds")).alias("samples_per_second"),
        )
        .withColumn("speedup", try_divide(throughput, baseline_throughput))
    )


def _evaluate_scores(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per run and scored image, with null ``is_correct`` and ``loss`` if it cannot be evaluated."""
    has_valid_scores = (size("scores") == CLASS_COUNT) & forall("scores", is_finite)
    cleaned_scores = scores.distinct().withColumn(
        "scores", when(has_valid_scores, col("scores"))
    )
    labels = images.filter(has_label()).select("image_id", "label")
    predicted = predicted_class(col("scores"))
    return cleaned_scores.join(labels, "image_id", "left").select(
        "run_id",
        "image_id",
        "label",
        predicted.alias("predicted"),
        (predicted == col("label")).alias("is_correct"),
        cross_entropy(col("scores"), col("label")).alias("loss"),
    )


def _aggregate_worker_epochs(batches: DataFrame) -> DataFrame:
    loss = col("loss")
    seconds = col("step_seconds")
    return (
        batches.distinct()
        .groupBy(*WORKER_KEYS, "epoch_no")
        .agg(
            count("*").alias("batch_count"),
            zeroifnull(F.sum(when(loss.isNotNull(), col("sample_count")))).alias(
                "samples_seen"
            ),
            zeroifnull(F.sum(loss * col("sample_count"))).alias("loss_sum"),
            count_if(~is_finite(loss)).alias("diverged_count"),
            F.sum(when(is_finite(seconds), seconds)).alias("seconds"),
        )
    )


def _mean_loss(
    loss_sum: Column, samples_seen: Column, diverged_count: Column
) -> Column:
    return when(diverged_count == 0, loss_sum / greatest(samples_seen, lit(1)))
