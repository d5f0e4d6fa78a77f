"""DuckDB SQL queries for the training run reports."""

PREDICTIONS = """
WITH usable AS (
    SELECT DISTINCT run_id, image_id, label, scores::DOUBLE[] AS scores, list_max(scores)::DOUBLE AS peak
    FROM digit_scores JOIN digit_images USING (image_id)
    WHERE label BETWEEN 0 AND 9 AND len(scores) = 10 AND len(list_filter(scores, lambda s: isfinite(s))) = 10
)
SELECT run_id, image_id, label, (list_position(scores, peak) - 1)::INTEGER AS predicted,
    predicted = label AS is_correct,
    ln(list_sum(list_transform(scores, lambda s: exp(s - peak)))) + (peak - scores[label + 1]) AS loss
FROM usable
"""

RUN_ACCURACY = f"""
SELECT run_id, count(label) AS sample_count, count(image_id) - count(label) AS skipped_count,
    count(*) FILTER (is_correct) AS correct_count,
    count(*) FILTER (is_correct) / greatest(count(label), 1) AS accuracy, avg(loss) AS mean_loss
FROM training_runs
LEFT JOIN (SELECT DISTINCT run_id, image_id FROM digit_scores) USING (run_id)
LEFT JOIN ({PREDICTIONS}) USING (run_id, image_id)
GROUP BY run_id
"""

CONFUSION_BY_MODE = f"""
WITH cells AS (
    SELECT run_mode, (cell // 10)::INTEGER AS label, (cell - cell // 10 * 10)::INTEGER AS predicted
    FROM (SELECT run_mode, unnest(range(100)) AS cell FROM (SELECT DISTINCT run_mode FROM training_runs))
), pairs AS (
    SELECT * FROM ({PREDICTIONS}) JOIN training_runs USING (run_id)
), counts AS (
    SELECT run_mode, label, predicted, count(run_id) AS pair_count
    FROM cells LEFT JOIN pairs USING (run_mode, label, predicted)
    GROUP BY ALL
)
SELECT *, pair_count / greatest(sum(pair_count) OVER (PARTITION BY run_mode, label), 1) AS label_share FROM counts
"""

DISTINCT_BATCHES = "SELECT DISTINCT * FROM batch_losses"
SAMPLES_SEEN = "coalesce(sum(sample_count) FILTER (loss IS NOT NULL), 0)::BIGINT"
MEAN_LOSS = f"""
CASE WHEN count(*) FILTER (NOT isfinite(loss)) = 0
    THEN coalesce(sum(loss * sample_count), 0) / greatest({SAMPLES_SEEN}, 1)
END
"""

EPOCH_LOSSES = f"""
WITH workers AS (
    SELECT run_id, epoch_no, worker_rank, count(*) AS batch_count, {SAMPLES_SEEN} AS samples_seen,
        {MEAN_LOSS} AS mean_loss
    FROM ({DISTINCT_BATCHES})
    GROUP BY run_id, epoch_no, worker_rank
), epochs AS (
    SELECT run_id, epoch_no, {MEAN_LOSS} AS epoch_loss FROM ({DISTINCT_BATCHES}) GROUP BY run_id, epoch_no
)
SELECT * FROM workers JOIN epochs USING (run_id, epoch_no)
"""

RUN_RESULTS = f"""
WITH workers AS (
    SELECT run_id, run_mode, unnest(range(world_size))::INTEGER AS worker_rank FROM training_runs
), progress AS (
    SELECT run_id, worker_rank, max(epoch_no) AS epoch_no, sum(step_seconds) FILTER (isfinite(step_seconds)) AS spent
    FROM ({DISTINCT_BATCHES})
    GROUP BY ALL
)
SELECT run_id, worker_rank, run_mode, coalesce(epoch_no, 0) AS last_epoch, coalesce(spent, 0) AS train_seconds,
    CASE WHEN epoch_no IS NULL THEN 0 ELSE losses.mean_loss END AS final_loss,
    CASE WHEN worker_rank = 0 THEN sample_count END AS eval_samples,
    CASE WHEN worker_rank = 0 THEN accuracy END AS accuracy
FROM workers
JOIN ({RUN_ACCURACY}) USING (run_id)
LEFT JOIN progress USING (run_id, worker_rank)
LEFT JOIN ({EPOCH_LOSSES}) AS losses USING (run_id, worker_rank, epoch_no)
"""

TRAINING_SPEEDUP = f"""
WITH workers AS (
    SELECT run_id, worker_rank, sum(sample_count) AS samples, sum(step_seconds) AS spent
    FROM ({DISTINCT_BATCHES})
    WHERE isfinite(step_seconds) AND step_seconds > 0
    GROUP BY ALL
), runs AS (
    SELECT run_id, sum(samples) AS samples, max(spent) AS spent FROM workers GROUP BY run_id
), settings AS (
    SELECT batch_size, world_size, count(*) AS run_count, sum(samples) / sum(spent) AS samples_per_second
    FROM runs JOIN training_runs USING (run_id)
    GROUP BY batch_size, world_size
)
SELECT this.*, this.samples_per_second / nullif(single.samples_per_second, 0) AS speedup
FROM settings AS this LEFT JOIN settings AS single ON single.batch_size = this.batch_size AND single.world_size = 1
"""
