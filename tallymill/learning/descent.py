"""Full-batch gradient descent. Each step averages the gradient over all training images, using all available cores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.learning.gradients import (
    Momentum,
    Totals,
    add_up,
    gradient_sum,
    sum_partitions,
)
from tallymill.learning.inputs import picture, pictures_and_labels
from tallymill.learning.network import Network
from tallymill.operators.partitioning import partition_count, repartition_small_scan
from tallymill.sources.tables import create_local_df
from tallymill.workspace import broadcast_value, cached


def compute_full_gradient(
    train_df: DataFrame, num_partitions: int, network: Network, parameters: np.ndarray
) -> Totals:
    """Sum the loss and gradient over all ``picture`` and ``label`` pairs. Only the parameters are broadcast."""
    with broadcast_value(train_df.sparkSession, parameters) as bc_parameters:

        def compute_partition_gradient(batches: Iterator[pa.RecordBatch]) -> Totals:
            return add_up(
                gradient_sum(network, bc_parameters.value, *pictures_and_labels(batch))
                for batch in batches
            )

        return sum_partitions(train_df, num_partitions, compute_partition_gradient)


def run_gradient_descent(
    examples: DataFrame, network: Network, optimiser: Momentum, steps: int
) -> Iterator[tuple[np.ndarray, Totals]]:
    """Yield the pre-update parameters and their gradient after each optimiser step. Empty input yields nothing."""
    with cached(
        repartition_small_scan(examples, "image_id").select(picture(examples), "label")
    ) as train_df:
        num_partitions = partition_count(train_df)
        for _ in range(steps):
            previous_parameters = optimiser.parameters
            gradient = compute_full_gradient(
                train_df, num_partitions, network, previous_parameters
            )
            if not gradient.sample_count:
                return
            optimiser.step(gradient.mean_vector)
            yield previous_parameters, gradient


def learning_curve(
    examples: DataFrame, network: Network, optimiser: Momentum, steps: int
) -> DataFrame:
    """Return the mean loss and the L2 norm of the parameters after 0 to ``steps`` steps."""
    rows = [
        (step_no, gradient.sample_count, gradient.mean_loss, _l2_norm(parameters))
        for step_no, (parameters, gradient) in enumerate(
            run_gradient_descent(examples, network, optimiser, steps + 1)
        )
    ]
    schema = "step_no int, sample_count bigint, mean_loss double, parameter_norm double"
    return create_local_df(examples.sparkSession, rows, schema)


def layer_training_stats(
    examples: DataFrame, network: Network, optimiser: Momentum, steps: int
) -> DataFrame:
    """Return the pre-update loss, gradient norm and L2 distance from the initial parameters, per step and layer."""
    initial_parameters = optimiser.parameters
    rows = []
    for step_no, (_, gradient) in enumerate(
        run_gradient_descent(examples, network, optimiser, steps), 1
    ):
        grads = network.matrices(gradient.mean_vector)
        deltas = network.matrices(optimiser.parameters - initial_parameters)
        for layer, grad, delta in zip(network.layers, grads, deltas):
            rows.append(
                (
                    step_no,
                    layer.name,
                    gradient.mean_loss,
                    _l2_norm(grad),
                    _l2_norm(delta),
                )
            )
    schema = "step_no int, layer_name string, mean_loss double, gradient_norm double, moved_norm double"
    return create_local_df(examples.sparkSession, rows, schema)


def _l2_norm(values: np.ndarray) -> float:
    return float(np.sqrt(np.square(values).sum()))
