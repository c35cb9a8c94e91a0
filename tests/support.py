"""Helpers for comparing results and building small test datasets. All rows built in tests are synthetic."""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chartloom.sources.schemas import get_table_schema
from chartloom.sources.tables import create_local_table
from chartloom.sources.workspace import Workspace
from chartloom.statements import load_statement

TOLERANCE = 1e-9


@dataclass
class JobRun:
    """A completed job run, with its input directory, result table and output workspace."""

    job: Callable
    data_dir: str
    table: pa.Table
    workspace: Workspace

    @cached_property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    def input(self, table_name: str, *columns: str) -> list[dict]:
        return read_table(self.data_dir, table_name, *columns)

    def stated(self, name: str) -> list[dict]:
        """Run the named SQL statement against the job's input and return its rows."""
        return run_sql(self.data_dir, load_statement(name)).to_pylist()

    def stored(self, name: str) -> list[dict]:
        return collect_rows(self.workspace.read(name))


def runs(jobs: Callable | Iterable[Callable], *datasets: str):
    """Parametrize a test over each job and dataset, passing the result through the ``run`` fixture."""
    cases = [
        pytest.param(
            None, marks=pytest.mark.job(job, dataset), id=f"{job.__name__}-{dataset}"
        )
        for job in ([jobs] if callable(jobs) else jobs)
        for dataset in datasets
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, *rows: tuple
) -> list:
    """Evaluate a column expression on the given rows and return one value per row."""
    return (
        create_local_table(spark, rows, schema)
        .select(expression.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def get_data_folder(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{root}/{scale_factor}"


def write_table(
    data_dir: Path, table_name: str, rows: Sequence[Mapping], part: str | None = None
) -> None:
    """Write rows as a Parquet input table. ``row_id`` defaults to the row index; other missing columns are null."""
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    path = data_dir / f"{table_name}.parquet"
    if part:
        path.mkdir(exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            rows_with_ids, to_arrow_schema(get_table_schema(table_name))
        ),
        path,
    )


def read_table(data_dir: str | Path, table_name: str, *columns: str) -> list[dict]:
    """Read an input table as a list of dicts, selecting all columns unless ``columns`` is given."""
    return pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    ).to_pylist()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a DataFrame or Arrow table as plain Python dicts and lists."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _order(value):
    if isinstance(value, dict):
        return _order(sorted(value.values(), key=_has_float))
    if isinstance(value, (list, tuple)):
        return (1, [_order(element) for element in value])
    return (
        (0, "")
        if value is None
        else (2, f"{value:.6g}" if isinstance(value, float) else str(value))
    )


def _has_float(value) -> bool:
    return (
        any(map(_has_float, value[:1]))
        if isinstance(value, list)
        else isinstance(value, float)
    )


def _close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _close(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right) and all(map(_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that rows and column order match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        sorted(s if isinstance(s, list) else collect_rows(s), key=_order)
        for s in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert _close(
            actual_row, expected_row
        ), f"got {str(actual_row)[:600]}, expected {str(expected_row)[:600]}"


def compute_pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def compute_auc_from_rows(rows: Iterable[dict], label_column: str = "label") -> float:
    """Compute ROC AUC from the rows' ``score`` and label columns."""
    return compute_pairwise_auc(
        *zip(*((row["score"], row[label_column]) for row in rows))
    )


def compute_recall_at_k(
    pairs: Sequence[tuple], vectors: Mapping[object, Sequence[float]], k: int = 10
) -> float:
    """Compute recall@k of (query ID, neighbour ID) pairs against the exact nearest neighbours by cosine similarity."""
    normed = np.array([vector / np.linalg.norm(vector) for vector in vectors.values()])
    cosines = normed @ normed.T - 9 * np.eye(len(normed))
    index = {vector_id: i for i, vector_id in enumerate(vectors)}
    cutoffs = np.sort(cosines)[:, -k] - 1e-9
    return sum(
        cosines[index[src], index[dst]] >= cutoffs[index[src]]
        for src, dst in set(pairs)
    ) / (k * len(normed))


def only(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row."""
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Iterable[dict], *columns: str) -> dict:
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    groups: dict = {}
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups.setdefault(key if len(columns) > 1 else key[0], []).append(row)
    return groups


def assert_valid_split(rows: list[dict], key_column: str, **split_tenths: int) -> None:
    """Assert that no key spans splits and each split has its tenths of the keys, with the remainder in the last."""
    assignments = {(row[key_column], row["split"]) for row in rows}
    n_keys = len({row[key_column] for row in rows})
    expected_sizes = {
        name: n_keys * tenths // 10 for name, tenths in split_tenths.items()
    }
    expected_sizes[list(split_tenths)[-1]] += n_keys - sum(expected_sizes.values())
    assert len(assignments) == n_keys
    assert Counter(split for _, split in assignments) == Counter(expected_sizes)


def encode_png(
    image: np.ndarray,
    filters: Sequence[int] = (0,),
    interlaced: bool = False,
    depth: int = 8,
) -> bytes:
    """Encode a ``[row, column, channel]`` array as PNG bytes, cycling through the given scanline filter types."""
    height, width, channels = image.shape
    passes = [image]
    if interlaced:
        passes = [
            image[::8, ::8],
            image[::8, 4::8],
            image[4::8, ::4],
            image[::4, 2::4],
            image[2::4, ::2],
        ]
        passes += [image[::2, 1::2], image[1::2]]
    scanlines = []
    for part in (part for part in passes if part.size):
        padded = np.pad(part.astype(int), ((1, 0), (1, 0), (0, 0)))
        neighbours = np.stack([padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]])
        left, up, upper_left = neighbours
        paeth = np.choose(
            np.abs(neighbours - (left + up - upper_left)).argmin(axis=0), neighbours
        )
        predictions = [0 * left, left, up, (left + up) // 2, paeth]
        for row in range(len(part)):
            ftype = filters[row % len(filters)]
            scanlines.append(
                bytes([ftype])
                + ((part[row] - predictions[ftype][row]) % 256)
                .astype(np.uint8)
                .tobytes()
            )
    header = struct.pack(
        ">IIBBBBB", width, height, depth, {1: 0, 3: 2, 4: 6}[channels], 0, 0, interlaced
    )
    compressed = zlib.compress(b"".join(scanlines))
    chunks = [
        b"IHDR" + header,
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def assert_principal_coordinates(
    rows: Sequence[dict], vectors: Sequence[Sequence[float]]
) -> None:
    """Assert that the rows' ``x`` and ``y`` match the vectors' 2D PCA projection, up to each component's sign."""
    centred = np.array(vectors) - np.mean(vectors, axis=0)
    expected = centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    actual = np.array([[row["x"], row["y"]] for row in rows])
    assert np.allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, rtol=0, atol=1e-6
    )
