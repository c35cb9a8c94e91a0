"""Distributed L-BFGS for models with very large embeddings, without collecting the gradient (Chen et al., 2014).

The ``embedding`` rows are partitioned into blocks that stay on the executors. In each step, every block sends each
sample shard the rows it uses and receives their gradients. Every iterate and search direction is a linear combination
of past gradients, so the driver only needs their pairwise dot products. Weights are collected once, at the end, and
only for blocks that changed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from chartloom.models.descent import FitHistory, minimise
from chartloom.models.network import Weights, flatten, unflatten
from chartloom.operators.batches import ROWS_PER_BATCH, slices
from chartloom.operators.placement import route_to_partitions, union_copartitioned
from chartloom.sources.scratch import get_checkpoint_folder

WEIGHTS_PER_BLOCK = 2**19

GradientFn = Callable[[Weights, Weights, pa.RecordBatch], float]


@dataclass(frozen=True)
class _GradientCombination:
    """A linear combination of stored gradients, with coefficients ``shares`` and Gram matrix ``products()``."""

    shares: np.ndarray
    products: Callable[[], np.ndarray]

    __array_ufunc__ = None

    def __add__(self, other: _GradientCombination) -> _GradientCombination:
        size = max(len(self.shares), len(other.shares))
        return _GradientCombination(
            sum(
                np.pad(term.shares, (0, size - len(term.shares)))
                for term in (self, other)
            ),
            self.products,
        )

    def __mul__(self, factor: float) -> _GradientCombination:
        return _GradientCombination(self.shares * factor, self.products)

    __rmul__ = __mul__

    def __neg__(self) -> _GradientCombination:
        return self * -1

    def __sub__(self, other: _GradientCombination) -> _GradientCombination:
        return self + -other

    def __matmul__(self, other: _GradientCombination) -> float:
        return (
            self.shares
            @ self.products()[: len(self.shares), : len(other.shares)]
            @ other.shares
        )

    def copy(self) -> _GradientCombination:
        return self


def minimise_in_blocks(
    shards: DataFrame,
    prior: Weights,
    penalties: Mapping[str, float],
    scales: Weights,
    learn: GradientFn,
    tolerance: float,
    learning_rate: float | None = None,
    rows_per_step: int = ROWS_PER_BATCH,
) -> tuple[Weights, FitHistory]:
    """Minimise the loss over cached rows, plus half of ``penalties`` times the squared distance from ``prior``.

    The ``inputs`` column lists the ``embedding`` rows that a sample uses. ``learn(gradient, weights, batch)``
    accumulates a batch's gradient and returns its loss; it receives only its shard's embedding rows, with ``inputs``
    reindexed to match. The steps match ``minimise`` with the same ``scales``, except that rows are shuffled as float32.
    """
    sc, n_shards, shape = (
        shards.sparkSession.sparkContext,
        shards.rdd.getNumPartitions(),
        prior["embedding"].shape,
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(shards.sparkSession))
    n_blocks = math.ceil(math.prod(shape) / WEIGHTS_PER_BLOCK)
    head = {name: array for name, array in prior.items() if name != "embedding"}
    # Reparameterise by the square roots of the scales, so the optimiser needs no preconditioner.
    sqrt_scales = {name: np.sqrt(scale) for name, scale in scales.items()}
    head_sqrt_scales, head_penalties = (
        flatten({n: np.broadcast_to(values[n], head[n].shape) for n in head})
        for values in (sqrt_scales, penalties)
    )
    gradients, head_gradients, gram = (
        [],
        np.empty((0, len(head_penalties))),
        np.empty((0, 0)),
    )

    with ExitStack() as stack:

        def persist_and_checkpoint(rdd: RDD) -> RDD:
            rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            stack.callback(rdd.unpersist)
            return rdd

        serialized = shards.mapInArrow(_serialize_batches, "batch binary").rdd
        samples = route_to_partitions(
            serialized.mapPartitionsWithIndex(
                lambda shard, rows: ((shard, row[0]) for row in rows)
            ),
            n_shards,
        )
        stack.callback(samples.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        routes = persist_and_checkpoint(
            route_to_partitions(
                samples.mapPartitionsWithIndex(
                    partial(_build_routing_table, shape[0], n_blocks)
                ),
                n_blocks,
            )
        )
        initial_blocks = [
            (
                n,
                (
                    prior["embedding"][n::n_blocks],
                    sqrt_scales["embedding"][n::n_blocks],
                ),
            )
            for n in range(n_blocks)
        ]
        blocks = persist_and_checkpoint(
            route_to_partitions(sc.parallelize(initial_blocks, n_blocks), n_blocks)
        )

        def compute_updates(point: _GradientCombination) -> tuple[RDD, np.ndarray]:
            n_used = len(point.shares)
            updated_blocks = union_copartitioned(
                blocks, *gradients[:n_used]
            ).mapPartitions(partial(_update_block_weights, point.shares), True)
            return updated_blocks, head_sqrt_scales * (
                point.shares @ head_gradients[:n_used]
            )

        def objective(
            point: _GradientCombination,
        ) -> tuple[float, _GradientCombination]:
            nonlocal head_gradients, gram
            updated_blocks, head_delta = compute_updates(point)
            updated_blocks.persist(StorageLevel.MEMORY_AND_DISK)
            shard_weights = route_to_partitions(
                union_copartitioned(updated_blocks, routes).mapPartitions(
                    partial(_send_weights_to_shards, n_blocks)
                ),
                n_shards,
            )
            compute_gradients = partial(
                _compute_shard_gradients,
                learn,
                unflatten(flatten(head) + head_delta, head),
                n_blocks,
                rows_per_step,
            )
            shard_gradients = route_to_partitions(
                union_copartitioned(shard_weights, samples).mapPartitionsWithIndex(
                    compute_gradients
                ),
                n_blocks,
            )
            aggregate_gradients = partial(
                _aggregate_block_gradients, penalties["embedding"], n_blocks
            )
            gradients.append(
                persist_and_checkpoint(
                    union_copartitioned(updated_blocks, shard_gradients).mapPartitions(
                        aggregate_gradients, True
                    )
                )
            )
            results = (
                union_copartitioned(*gradients[::-1])
                .mapPartitions(_compute_gradient_dot_products)
                .collect()
            )
            shard_gradients.cleanShuffleDependencies()
            updated_blocks.unpersist()

            loss, head_gradient, dot_products = map(sum, zip(*results))
            head_gradients = np.vstack(
                [
                    head_gradients,
                    head_sqrt_scales * (head_gradient + head_penalties * head_delta),
                ]
            )
            gram = np.pad(gram, (0, 1))
            gram[-1] = gram[:, -1] = (
                dot_products[::-1] + head_gradients @ head_gradients[-1]
            )
            return loss + head_delta @ (
                head_penalties * head_delta
            ) / 2, _GradientCombination(np.eye(len(gram))[-1], point.products)

        solution = minimise(
            objective,
            _GradientCombination(np.empty(0), lambda: gram),
            tolerance,
            learning_rate=learning_rate,
        )
        updated_blocks, head_delta = compute_updates(solution.point)
        weights = {
            "embedding": prior["embedding"].astype(np.float64),
            **unflatten(flatten(head) + head_delta, head),
        }
        changed_blocks = updated_blocks.filter(lambda item: item[1][-1].any())
        for block, rows in changed_blocks.mapValues(lambda state: state[0]).collect():
            weights["embedding"][block::n_blocks] = rows
    return weights, solution.progress


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"batch": [pickle.dumps(batch)]}) for batch in batches)


def _build_routing_table(
    n_inputs: int, n_blocks: int, shard: int, batches: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield, for each block, the block-local indices of the inputs that this shard uses."""
    is_used = np.zeros(n_inputs, bool)
    for _, batch in batches:
        inputs = pickle.loads(batch)["inputs"]
        while pa.types.is_list(inputs.type):
            inputs = inputs.flatten()
        is_used[inputs.to_numpy()] = True
    for block in range(n_blocks):
        yield block, (shard, np.flatnonzero(is_used[block::n_blocks]).astype(np.int32))


def _update_block_weights(
    shares: np.ndarray, items: Iterator[tuple]
) -> Iterator[tuple]:
    """Apply a combination of gradients to a block, yielding its weights, square-root scales and weight delta."""
    block, (prior, sqrt_scales) = next(items)
    delta = np.zeros(prior.shape)
    for coefficient, (_, (gradient, *_)) in zip(shares, items, strict=True):
        delta += coefficient * gradient
    delta *= sqrt_scales
    yield block, (prior + delta, sqrt_scales, delta)


def _send_weights_to_shards(n_blocks: int, items: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each shard's input indices and embedding rows, given an updated block and its routing table."""
    block, (weights, *_) = next(items)
    for _, (shard, local_indices) in items:
        yield shard, (
            block,
            local_indices * n_blocks + block,
            weights[local_indices].astype(np.float32),
        )


def _compute_shard_gradients(
    learn: GradientFn,
    head: Weights,
    n_blocks: int,
    rows_per_step: int,
    shard: int,
    items: Iterator[tuple],
) -> Iterator[tuple]:
    """Compute a shard's gradient for each block. The first block also receives the loss and the head gradient."""
    _, inputs, rows = zip(*sorted(message for _, message in islice(items, n_blocks)))
    used_inputs = np.concatenate(inputs)
    index_map = np.zeros(used_inputs.max(initial=0) + 1, np.int32)
    index_map[used_inputs] = np.arange(len(used_inputs))
    weights = {"embedding": np.concatenate(rows, dtype=np.float64), **head}
    loss = 0.0
    gradient = {name: np.zeros(array.shape) for name, array in weights.items()}
    for _, serialized in items:
        batch = pickle.loads(serialized)
        batch = batch.drop_columns("inputs").append_column(
            "inputs", _remap_indices(batch["inputs"], index_map)
        )
        loss += sum(
            learn(gradient, weights, chunk) for chunk in slices([batch], rows_per_step)
        )
    block_gradients = np.split(
        gradient.pop("embedding").astype(np.float32),
        np.cumsum([len(indices) for indices in inputs]),
    )
    for block in range(n_blocks):
        yield block, (
            inputs[block],
            block_gradients[block],
            (shard, 0, 0) if block else (shard, loss, flatten(gradient)),
        )


def _remap_indices(indices: pa.Array, numbers: np.ndarray) -> pa.Array:
    if not pa.types.is_list(indices.type):
        return pa.array(numbers[indices.to_numpy()])
    offsets = indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], _remap_indices(indices.flatten(), numbers)
    )


def _aggregate_block_gradients(
    penalty: float, n_blocks: int, items: Iterator[tuple]
) -> Iterator[tuple]:
    """Sum the shard results and L2 penalty into a block's scaled gradient, partial loss and partial head gradient."""
    block, (_, sqrt_scales, delta) = next(items)
    gradient = penalty * delta
    partial_sums = [(-1, penalty * np.sum(delta**2) / 2, 0)]
    for _, (inputs, shard_gradient, shard_sums) in items:
        gradient[inputs // n_blocks] += shard_gradient
        partial_sums.append(shard_sums)
    _, loss, head_gradient = map(sum, zip(*sorted(partial_sums)))
    yield block, ((sqrt_scales * gradient).astype(np.float32), loss, head_gradient)


def _compute_gradient_dot_products(items: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a block's latest loss and head gradient, and the dot products of its latest gradient with every gradient.

    ``items`` must be ordered newest first.
    """
    _, (latest, loss, head_gradient) = next(items)
    latest_f64 = latest.astype(np.float64)
    yield loss, head_gradient, np.array(
        [
            np.vdot(latest_f64, latest_f64),
            *(np.vdot(latest_f64, previous) for _, (previous, *_) in items),
        ]
    )
