"""Low-rank factorisation of a sparse matrix by blocked alternating least squares. Missing entries are observed zeros.

Rows and columns are partitioned into a few bands. The matrix is shuffled once, into one partition per pair of bands,
and stays there. The factors are stored in blocks. Each half step sends every row of one factor to its band's partitions
and sums the partial products for each block of the other. Since all entries have equal weight, all rows share one small
linear system. Only that system is collected to the driver, never the factors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.batches import Columns, map_batches
from chartloom.operators.packing import pack_int_arrays, unpack_int_arrays
from chartloom.operators.placement import route_to_partitions, union_copartitioned
from chartloom.session import get_shuffle_partitions
from chartloom.sources.scratch import passing_snapshots, snapshot

N_SWEEPS = 3
# A fit has converged once a half step lowers the loss by no more than this fraction of the total decrease so far.
TOLERANCE = 1e-3

# Blocks depend only on the matrix and are summed in a fixed order, so the factors are identical on any cluster.
ENTRIES_PER_TILE = 2**21
MAX_BLOCK_ROWS = 2**15
_SMALL_TILE_ENTRIES, _SMALL_BLOCKS = 2**12, 8
# A task holds one band of each factor, and a factor is shuffled once per band, so keep the band count low.
MAX_BAND_ROWS = 2**18
_ENTRIES_PER_TASK = 2**27
_SMALL_TASK_ENTRIES, _SMALL_BANDS = 2**21, 4
_ENTRIES_PER_LIST = 2**16
# A task may buffer all the submatrices it splits from its tiles before writing any to the shuffle.
_TILES_PER_TASK = 12

# The rows gathered for one batch of a sparse product should fit in the CPU cache.
_ELEMENTS_PER_BATCH = 2**15
_FACTOR_SCHEMA = "block int, numbers binary, gram array<double>"

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


class Factorization(NamedTuple):
    """The ``vector`` for each ``row``, the matrix's leading singular values, and the loss after each half step."""

    vectors: DataFrame
    singular_values: np.ndarray
    losses: list[float]
    converged: bool


class _Factor(NamedTuple):
    """A materialised factor, with one DataFrame row per block, and its Gram matrix."""

    blocks: DataFrame
    gram: np.ndarray


class _FactorPartitioning(NamedTuple):
    """Modulo partitioning of a factor's row indices into blocks and into bands."""

    n_blocks: int
    height: int
    n_bands: int

    @property
    def band_height(self) -> int:
        return math.ceil(self.n_blocks * self.height / self.n_bands)

    def shared(self, block: int, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-local and band-local indices of the rows that are in both ``block`` and ``band``."""
        indices_in_band, bands = np.divmod(
            block + self.n_blocks * np.arange(self.height), self.n_bands
        )
        return np.flatnonzero(bands == band), indices_in_band[bands == band]


def choose_band_count(n_rows: int, n_entries: int) -> int:
    """Choose the band count for a matrix with about ``n_entries`` entries and ``n_rows`` as its larger dimension."""
    n_tasks = max(
        1,
        n_entries / _ENTRIES_PER_TASK,
        min(n_entries / _SMALL_TASK_ENTRIES, _SMALL_BANDS**2),
    )
    return math.ceil(max(n_rows / MAX_BAND_ROWS, math.sqrt(n_tasks)))


def factorize(
    entries: DataFrame,
    shape: tuple[int, int],
    rank: int,
    n_sweeps: int | None = N_SWEEPS,
    penalty: float = 0.1,
    seed: int = 0,
) -> Factorization:
    """Approximate a materialised table of ``row``, ``column`` and ``value`` as a product of two rank-``rank`` factors.

    Row and column indices start at 0; assigning them in order of entry count balances the blocks. The loss is the
    squared error over the whole matrix plus ``penalty`` times the factors' squared norms. The row factor is solved
    ``n_sweeps`` times, or until convergence if that is ``None``. It is returned as the left singular vectors scaled by
    the square roots of their singular values.
    """

    def read_entries(tile: pa.StructScalar) -> SparseEntries:
        return tuple(
            field.to_numpy(zero_copy_only=False)
            for field in tile["entries"].values.flatten()
        )

    n_entries = entries.count()
    n_bands = choose_band_count(max(shape), n_entries)
    n_buckets = n_bands * (1 + math.isqrt(n_entries // _ENTRIES_PER_LIST) // n_bands)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("row", "column", "value"))
    ).alias("entries")
    tiles = (
        entries.groupBy(F.col("row") % n_buckets, F.col("column") % n_buckets)
        .agg(sorted_entries)
        .select("entries")
    )
    with passing_snapshots(entries.sparkSession) as materialise:
        return factorize_tiles(
            materialise(tiles),
            read_entries,
            shape,
            n_bands,
            rank,
            n_sweeps,
            penalty,
            seed,
        )


def factorize_tiles(
    tiles: DataFrame,
    read_tile: Callable[[pa.StructScalar], SparseEntries],
    shape: tuple[int, int],
    n_bands: int,
    rank: int,
    n_sweeps: int | None = N_SWEEPS,
    penalty: float = 0.1,
    seed: int = 0,
) -> Factorization:
    """Like ``factorize``, for a materialised table of tiles that ``read_tile`` decodes into rows, columns and values.

    This is fastest when a tile's rows and columns each span at most two bands. A tile that spans all bands splits into
    small submatrices, which fetch a row of each factor for every few entries.
    """
    if rank < 1 or penalty <= 0 or (n_sweeps is not None and n_sweeps < 1):
        raise ValueError(
            "the rank, the number of sweeps and the penalty must be positive"
        )

    matrix = _place(tiles, read_tile, n_bands)
    n_entries, sum_squares = _exact_sums(
        matrix.map(lambda item: item[1][1:]).mapPartitions(_exact_sums).collect()
    )[0]
    if not math.isfinite(sum_squares):
        raise ValueError("the entries must be finite")
    n_blocks = math.ceil(
        max(
            max(1, *shape) / MAX_BLOCK_ROWS,
            math.sqrt(n_entries / ENTRIES_PER_TILE),
            min(math.sqrt(n_entries / _SMALL_TILE_ENTRIES), _SMALL_BLOCKS),
        )
    )
    sides = [
        _FactorPartitioning(n_blocks, math.ceil(size / n_blocks), n_bands)
        for size in shape
    ]
    losses = []
    with passing_snapshots(tiles.sparkSession) as materialise:
        # The random initial factor is scaled so that its Gram matrix is approximately the identity.
        solved = _Factor(
            _init_random_blocks(tiles, n_blocks, sides[1].height, rank, seed),
            np.eye(rank),
        )
        for half_step in count():
            fixed = solved
            normal_matrix = fixed.gram + penalty * np.eye(rank)
            # Avoid ``inv``: the threaded LU in some OpenBLAS builds hangs once the process has forked to start Spark.
            inverse = np.linalg.pinv(normal_matrix, hermitian=True)
            products = _products(matrix, fixed.blocks, inverse, half_step % 2, sides)
            blocks = materialise(
                _sum_partial_products(
                    tiles.sparkSession, products, rank, sides[half_step % 2]
                )
            )
            solved = _Factor(blocks, _sum_gram_matrices(blocks, rank))
            losses.append(
                float(
                    sum_squares
                    - np.sum(solved.gram * normal_matrix)
                    + penalty * np.trace(fixed.gram)
                )
            )
            converged = half_step > 1 and losses[-2] - losses[-1] <= TOLERANCE * max(
                sum_squares - losses[-1], penalty
            )
            if half_step % 2 == 0 and (
                converged if n_sweeps is None else half_step // 2 + 1 == n_sweeps
            ):
                break
        transform, singular_values = _compute_balancing_transform(
            solved.gram, fixed.gram
        )
        vectors = snapshot(
            _blocks_to_rows(solved.blocks, transform, n_blocks).filter(
                F.col("row") < shape[0]
            )
        )
    matrix.cleanShuffleDependencies()
    return Factorization(vectors, singular_values, losses[1:], converged)


def _partition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    n_partitions = min(n_blocks, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, "block").sortWithinPartitions(
        "block", "peer"
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(
        (record.as_py() for batch in batches for record in batch.to_struct_array()),
        itemgetter("block"),
    )


def _to_single_row_batch(**fields: float | bytes | np.ndarray | list) -> pa.RecordBatch:
    def to_arrow_array(value: float | bytes | np.ndarray | list) -> pa.Array:
        if isinstance(value, np.ndarray):
            return pa.array([value.tobytes()])
        return pa.array([value], pa.int32() if isinstance(value, int) else None)

    return pa.record_batch(
        {name: to_arrow_array(value) for name, value in fields.items()}
    )


def _place(
    tiles: DataFrame,
    read_tile: Callable[[pa.StructScalar], SparseEntries],
    n_bands: int,
) -> RDD:
    """Split each tile into one submatrix per pair of bands it overlaps, and shuffle each to its partition.

    A submatrix stores the distinct band-local row and column indices it uses, plus each entry's positions in those
    lists and its value. Each record also carries the entry count and the sum of squared values.
    """

    def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, columns, values in (
            read_tile(tile) for batch in batches for tile in batch.to_struct_array()
        ):
            partition_ids = (rows % n_bands * n_bands + columns % n_bands).astype(
                np.min_scalar_type(n_bands**2)
            )
            for partition_id, indices in enumerate(
                np.split(
                    np.argsort(partition_ids, kind="stable"),
                    np.cumsum(np.bincount(partition_ids)),
                )
            ):
                if len(indices):
                    partition_values = values[indices]
                    value_bits = partition_values.astype(np.float32).view(np.uint32)
                    submatrix = pack_int_arrays(
                        *_unique_with_inverse(rows[indices] // n_bands),
                        *_unique_with_inverse(columns[indices] // n_bands),
                        value_bits,
                    )
                    yield _to_single_row_batch(
                        home=partition_id,
                        piece=submatrix,
                        n=len(partition_values),
                        squares=float(partition_values @ partition_values),
                    )

    if (
        n_tasks := math.ceil(tiles.count() / _TILES_PER_TASK)
    ) > tiles.rdd.getNumPartitions():
        tiles = tiles.repartition(
            max(n_tasks, get_shuffle_partitions(tiles.sparkSession))
        )
    submatrices_df = tiles.mapInArrow(
        split_tiles, "home int, piece binary, n int, squares double"
    )
    return route_to_partitions(
        submatrices_df.rdd.map(lambda row: (row[0], row[1:])), n_bands**2
    )


def _exact_sums(pairs: Iterable[tuple[float, float]]) -> list[tuple[float, float]]:
    """Return the element-wise sum of ``pairs`` as a one-item list. The result is independent of input order."""
    return [tuple(map(math.fsum, zip((0, 0), *pairs)))]


def _unique_with_inverse(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct indices and the position of each input element among them."""
    is_used = np.bincount(indices) > 0
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[indices]


def _init_random_blocks(
    df: DataFrame, n_blocks: int, height: int, rank: int, seed: int
) -> DataFrame:
    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _group_by_block(batches):
            values = np.random.default_rng([seed % 2**64, block]).normal(
                size=(height, rank)
            )
            yield _to_single_row_batch(
                block=block,
                numbers=(values / math.sqrt(max(n_blocks * height, 1))).astype(
                    np.float32
                ),
            )

    blocks = df.sparkSession.range(
        n_blocks, numPartitions=math.ceil(n_blocks / _SMALL_BLOCKS)
    ).toDF("block")
    return blocks.mapInArrow(generate_blocks, "block int, numbers binary")


def _products(
    matrix: RDD,
    given: DataFrame,
    inverse: np.ndarray,
    side: int,
    sides: list[_FactorPartitioning],
) -> RDD:
    """Compute each partition's contribution to the least-squares solution, holding the ``given`` factor fixed.

    ``side`` 0 solves for the row factor and ``side`` 1 for the column factor.
    """
    rank = len(inverse)
    n_bands = sides[side].n_bands
    solved_side = sides[side]
    fixed_side = sides[1 - side]

    def replicate_block(row: tuple[int, bytes]) -> Iterator[tuple]:
        block = row[0]
        scaled = (_matrix(row[1], rank) @ inverse).astype(np.float32)
        for band in range(n_bands):
            factor_rows = scaled[fixed_side.shared(block, band)[0]]
            for other_band in range(n_bands):
                yield (
                    band * n_bands + other_band if side else other_band * n_bands + band
                ), (block, factor_rows)

    def multiply_partition(
        partition_id: int, items: Iterator[tuple]
    ) -> Iterator[tuple]:
        bands = divmod(partition_id, n_bands)
        scaled = np.empty((fixed_side.band_height, rank), np.float32)
        for _, (block, factor_rows) in islice(items, fixed_side.n_blocks):
            scaled[fixed_side.shared(block, bands[1 - side])[1]] = factor_rows
        # Submatrices arrive in any order. The effect on the float64 sum disappears when it is rounded to float32.
        totals = np.zeros((solved_side.band_height, rank))
        for _, (submatrix, *_) in items:
            *index_arrays, value_bits = unpack_int_arrays(submatrix)
            solved_indices, solved_positions, fixed_indices, fixed_positions = (
                index_arrays[2:] + index_arrays[:2] if side else index_arrays
            )
            values = value_bits.astype(np.uint32).view(np.float32)
            totals[solved_indices] += _sparse_product(
                solved_positions, fixed_positions, values, scaled[fixed_indices]
            )
        for block in range(solved_side.n_blocks):
            total = totals[solved_side.shared(block, bands[side])[1]]
            yield block, bands[side], bands[1 - side], total.astype(
                np.float32
            ).tobytes()

    replicated_factor = route_to_partitions(
        given.select("block", "numbers").rdd.flatMap(replicate_block), n_bands**2
    )
    return union_copartitioned(replicated_factor, matrix).mapPartitionsWithIndex(
        multiply_partition
    )


def _sum_partial_products(
    spark: SparkSession, products: RDD, rank: int, side: _FactorPartitioning
) -> DataFrame:
    def sum_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, records in _group_by_block(batches):
            total = np.zeros((side.height, rank))
            for record in records:
                total[side.shared(block, record["band"])[0]] += _matrix(
                    record["numbers"], rank
                )
            yield _to_single_row_batch(
                block=block,
                numbers=total.astype(np.float32),
                gram=(total.T @ total).ravel().tolist(),
            )

    products_df = spark.createDataFrame(
        products, "block int, band int, peer int, numbers binary"
    )
    return _partition_by_block(products_df, side.n_blocks).mapInArrow(
        sum_by_block, _FACTOR_SCHEMA
    )


def _matrix(numbers: bytes, rank: int) -> np.ndarray:
    return np.frombuffer(numbers, np.float32).reshape(-1, rank)


def _sparse_product(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix with no empty rows by ``dense``, batching rows that have the same entry count."""
    lengths, rank = np.bincount(rows), dense.shape[1]
    row_positions = np.argsort(np.argsort(lengths, kind="stable")).astype(
        np.min_scalar_type(len(lengths))
    )
    entry_order = np.argsort(row_positions[rows], kind="stable")
    columns = columns[entry_order]
    values = values[entry_order]
    products = []
    for length, n_rows in np.transpose(np.unique(lengths, return_counts=True)).tolist():
        end, batch_size = n_rows * length, max(
            1, _ELEMENTS_PER_BATCH // (length * rank)
        )
        indices, weights = columns[:end].reshape(n_rows, length), values[:end].reshape(
            n_rows, 1, length
        )
        products += [
            weights[i : i + batch_size] @ dense.take(indices[i : i + batch_size], 0)
            for i in range(0, n_rows, batch_size)
        ]
        columns, values = columns[end:], values[end:]
    return np.concatenate(products)[row_positions, 0]


def _sum_gram_matrices(blocks: DataFrame, rank: int) -> np.ndarray:
    """Sum the per-block Gram matrices, using decimals so the result is independent of summation order."""
    elements_df = blocks.select(F.posexplode("gram").alias("place", "value"))
    sums = (
        elements_df.groupBy("place")
        .agg(F.sum(F.col("value").cast("decimal(38, 15)")).cast("double"))
        .toArrow()
    )
    return sums.sort_by("place")[1].to_numpy().reshape(rank, rank)


def _compute_balancing_transform(
    solved_gram: np.ndarray, fixed_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that maps the solved factor to ``U * sqrt(S)`` of the SVD, and the singular values ``S``."""
    fixed_eigenvalues, fixed_eigenvectors = np.linalg.eigh(fixed_gram)
    gram_sqrt = fixed_eigenvectors * np.sqrt(fixed_eigenvalues.clip(0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_sqrt.T @ solved_gram @ gram_sqrt)
    singular_values = np.sqrt(eigenvalues[::-1].clip(0))
    is_significant = singular_values > 1e-4 * singular_values[0]
    scales = np.divide(
        1,
        np.sqrt(singular_values),
        out=np.zeros(len(eigenvalues)),
        where=is_significant,
    )
    return gram_sqrt @ eigenvectors[:, ::-1] * scales, singular_values


def _blocks_to_rows(
    blocks: DataFrame, transform: np.ndarray, n_blocks: int
) -> DataFrame:
    def apply_transform(batch: pa.RecordBatch) -> Iterator[Columns]:
        vectors = _matrix(batch["numbers"][0].as_py(), len(transform)) @ transform
        rows = pa.ListArray.from_arrays(
            np.arange(0, vectors.size + 1, len(transform), np.int32), vectors.ravel()
        )
        yield {"vectors": pa.ListArray.from_arrays([0, len(rows)], rows)}

    transformed_df = map_batches(
        blocks.drop("gram"),
        ["numbers"],
        apply_transform,
        "vectors array<array<double>>",
        rows_per_step=1,
    )
    exploded_df = transformed_df.select(
        "block", F.posexplode("vectors").alias("place", "vector")
    )
    return exploded_df.select(
        (F.col("place").cast("long") * n_blocks + F.col("block")).alias("row"), "vector"
    )
