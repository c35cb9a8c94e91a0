"""Running NumPy on Arrow batches inside tasks, for the matrix work that SQL has no operator for."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

ROWS_PER_BATCH = 1_024
MAX_COLLECTED_NUMBERS = 2**23
_BLOCK_SIZE = 2**13
_SUMMARIES_PER_CORE = 2


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``n_bytes``, or of a single row that is larger."""
    for batch in batches:
        if batch.nbytes > n_bytes and batch.num_rows > 1:
            yield from split_batches_by_size(
                slices([batch], (batch.num_rows + 1) // 2), n_bytes
            )
        else:
            yield batch


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def to_python(values: pa.Array) -> list:
    """A column as plain values, lists and dicts. Going field by field is many times faster than ``to_pylist``."""
    kind = values.type
    if pa.types.is_struct(kind):
        names = [field.name for field in kind]
        rows = [dict(zip(names, row)) for row in zip(*map(to_python, values.flatten()))]
    elif pa.types.is_map(kind):
        rows = [dict(entries or ()) for entries in values.to_pylist()]
    elif pa.types.is_list(kind):
        elements = iter(to_python(values.flatten()))
        rows = [
            list(islice(elements, length))
            for length in values.value_lengths().fill_null(0).to_numpy()
        ]
    elif pa.types.is_string(kind) or kind == pa.timestamp("us"):
        return values.to_numpy(zero_copy_only=False).tolist()
    else:
        return values.to_pylist()
    return [
        row if present else None
        for row, present in zip(rows, values.is_valid().to_numpy(zero_copy_only=False))
    ]


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Named columns as a batch. A NumPy matrix becomes a column with one list per row."""
    return pa.RecordBatch.from_arrays(
        [_to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _to_array(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), kind.value_type), kind
        )
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def map_batches(
    df: DataFrame,
    inputs: Sequence[str],
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    rows_per_step: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Replace the columns ``inputs`` by those of ``schema``, which ``compute`` derives from a batch of rows.

    ``compute`` yields one or more sets of columns as long as the batch; each set becomes one output row
    per input row. ``rows_per_step`` bounds the memory that a step needs.
    """
    kept = [field for field in df.schema if field.name not in inputs]
    result = StructType(
        [*kept, *(StructType.fromDDL(schema) if isinstance(schema, str) else schema)]
    )
    names = [field.name for field in kept]
    arrow_schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows_per_step):
            for columns in compute(batch):
                yield to_batch(
                    {**{name: batch[name] for name in names}, **columns}, arrow_schema
                )

    return df.mapInArrow(run, result)


def sum_over_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Add up the ``size`` numbers that ``summarise`` gives for each partition of a stored or cached table.

    The number of summaries follows the cores, not the data. A few small ones are simply collected. Beyond
    that they are cut into blocks that executors add up, so that only one summary's worth is collected.
    """
    schema = "block int, values binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = np.asarray(summarise(batches), dtype=np.float64).ravel()
        for block, start in enumerate(range(0, size, _BLOCK_SIZE)):
            if summary[start : start + _BLOCK_SIZE].any():
                yield _serialize_block(block, summary[start : start + _BLOCK_SIZE])

    def add(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(
            key[0].as_py(),
            sum(
                np.frombuffer(part) for b in batches for part in b["values"].to_pylist()
            ),
        )

    most_tasks = _SUMMARIES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    blocks = df.coalesce(most_tasks).mapInArrow(cut, schema)
    if min(df.rdd.getNumPartitions(), most_tasks) * size > MAX_COLLECTED_NUMBERS:
        blocks = blocks.groupBy("block").applyInArrow(add, schema)
    total = np.zeros(size)
    for block, values in blocks.collect():
        total[block * _BLOCK_SIZE : (block + 1) * _BLOCK_SIZE] += np.frombuffer(values)
    return total


def _serialize_block(number: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": pa.array([number], pa.int32()), "values": [values.tobytes()]}
    )
