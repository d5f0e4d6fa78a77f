"""Training by model averaging, with one Spark job per epoch regardless of dataset size.

In each epoch, every task trains a local model on a random shard, and the local models are then averaged
(McMahan et al., "Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tallymill.learning.gradients import Momentum, Totals, sum_partitions
from tallymill.learning.inputs import input_slices, picture, pictures_and_labels
from tallymill.learning.network import Network
from tallymill.workspace import broadcast_value, cached

BATCH_SIZE = 32
# Local models learn little if they take only a few steps per epoch. This shard size gives 128 steps.
SHARD_ROWS = 4096


def train_averaged(
    examples: DataFrame,
    sample_count: int,
    network: Network,
    initial_parameters: np.ndarray,
    epochs: int,
    seed: int,
    shard_rows: int = SHARD_ROWS,
) -> np.ndarray:
    """Train on ``sample_count`` examples in shards of up to roughly ``shard_rows`` rows, regardless of cluster size."""
    if not sample_count:
        return initial_parameters
    num_shards = -(-sample_count // shard_rows)
    shuffle_key = xxhash64(lit(seed), "image_id")
    shuffled = examples.repartition(num_shards, shuffle_key).sortWithinPartitions(
        shuffle_key
    )
    parameters = initial_parameters
    with cached(shuffled.select(picture(examples), "label")) as train_df:
        for _ in range(epochs):
            parameters = _train_local_models(
                train_df, num_shards, network, parameters.astype(np.float32)
            ).mean_vector
    return parameters


def _train_local_models(
    train_df: DataFrame, num_shards: int, network: Network, parameters: np.ndarray
) -> Totals:
    """Run one epoch. The result's vector is the sum of the local models' parameters, weighted by shard size."""
    with broadcast_value(train_df.sparkSession, parameters) as bc_parameters:

        def train_partition(batches: Iterator[pa.RecordBatch]) -> Totals:
            optimiser = Momentum(bc_parameters.value)
            sample_count = 0
            loss_sum = 0.0
            for images, labels in map(pictures_and_labels, batches):
                sample_count += len(labels)
                for batch_slice, inputs in input_slices(images, BATCH_SIZE):
                    loss, gradient = network.loss_and_gradient(
                        optimiser.parameters, inputs, labels[batch_slice]
                    )
                    optimiser.step(gradient / BATCH_SIZE)
                    loss_sum += loss
            return Totals(sample_count, loss_sum, sample_count * optimiser.parameters)

        return sum_partitions(train_df, num_shards, train_partition)
