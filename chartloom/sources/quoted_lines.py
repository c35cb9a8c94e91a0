"""Read CSV records with line breaks in quoted fields, in parallel across input splits.

Embedded quotes are doubled, so a line break ends a record if and only if an even number of quotes precedes it in the
file. A first pass computes each split's quote parity, and a running sum determines which splits start inside a quoted
field. Each split's lines are then merged into records. Only the few records that span split boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.arrays import collect_in_order
from chartloom.session import apply_default_settings
from chartloom.sources.scratch import snapshot

# Split metadata is broadcast, so its size is capped. At Spark's default split size, this allows 500 TB of input.
MAX_SPLITS = 2**22

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FRAGMENT_SCHEMA = "split bigint, record binary, is_first boolean, is_whole boolean"


class UnbalancedQuotesError(ValueError):
    """Raised when a file has an odd number of quotes, so its record boundaries cannot be determined."""


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw CSV ``record`` with ``is_header`` (first in its file) and ``folders`` (partition values).

    Records end in LF or CRLF, and blank records are dropped. Lines that would be merged only because of a stray
    quote within a field raise an error.
    """
    # Pin the split size. Otherwise it depends on the executor count, which may change between passes.
    apply_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    raw_df = spark.read.text(path, lineSep="\n")
    lines = raw_df.select(
        F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_block_length",
        ).alias("split"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
        F.struct(F.lit(0).alias("_none"), *raw_df.drop("value").columns).alias(
            "folders"
        ),
    )
    splits = snapshot(_describe_splits(lines))
    n_splits, n_continuations, unbalanced_file = splits.agg(
        F.count("*"), F.count_if("is_inside"), F.min("unbalanced")
    ).first()
    if unbalanced_file:
        raise UnbalancedQuotesError(f"{unbalanced_file} has an odd number of quotes")
    if n_splits > MAX_SPLITS:
        raise ValueError(
            f"{path} has over {MAX_SPLITS:,} splits; raise spark.sql.files.maxPartitionBytes"
        )

    split_metadata = F.broadcast(splits.drop("file", "unbalanced"))
    in_quotes = F.coalesce(
        "is_inside", F.raise_error(F.lit(f"{path} changed while it was read"))
    ).alias("is_inside")
    annotated_lines = lines.select("split", "line").join(
        split_metadata, "split", "left"
    )

    def build_fragments(df: DataFrame) -> DataFrame:
        binary_lines = df.select("split", in_quotes, F.col("line").cast("binary"))
        return binary_lines.mapInArrow(_pieces, _FRAGMENT_SCHEMA).join(
            split_metadata, "split"
        )

    is_header = (F.col("is_first") & (F.col("start") == 0)).alias("is_header")
    records = (
        build_fragments(annotated_lines)
        .filter("is_whole")
        .select(F.col("record").cast("string"), is_header, "folders")
    )
    if n_continuations:
        start_split = F.when(
            F.col("is_first") & F.col("is_inside"), F.col("opened_in")
        ).otherwise(F.col("split"))
        fragments = (
            build_fragments(annotated_lines.filter("is_inside OR toggles"))
            .filter("NOT is_whole")
            .groupBy(start_split, "folders")
        )
        merged_record = F.array_join(
            collect_in_order(F.col("record").cast("string"), "start"), "\n"
        ).alias("record")
        records = records.unionByName(
            fragments.agg(
                merged_record, F.bool_or(is_header).alias("is_header")
            ).select(records.columns)
        )
    return _checked(records, path)


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Determine whether each split starts inside a quoted field, and the split where that record began (``opened_in``).

    A line with an odd quote count opens or closes a multiline record, so the last one before such a split opened it.
    """
    line = F.col("line")
    has_odd_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    split_counts = lines.groupBy("split", "file", "start", "folders").agg(
        F.count_if(has_odd_quotes).alias("n_odd")
    )
    file_window = Window.partitionBy("file")
    n_odd = F.col("n_odd")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    metadata_cols = {
        "is_inside": F.zeroifnull(F.sum(n_odd).over(preceding_window)) % 2 == 1,
        "toggles": n_odd % 2 == 1,
        "opened_in": F.last(F.when(n_odd > 0, F.col("split")), ignorenulls=True).over(
            preceding_window
        ),
        "unbalanced": F.when(F.sum(n_odd).over(file_window) % 2 == 1, F.col("file")),
    }
    return split_counts.withColumns(metadata_cols).drop("n_odd")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records, plus the fragments of any records that cross its boundaries."""
    for (split, in_quotes), chunks in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        is_first = True
        for records, is_terminated in _merge_quoted_lines(
            (lines for _, lines in chunks), in_quotes
        ):
            first_mask = (np.arange(len(records)) == 0) & is_first
            columns = [
                np.full(len(records), split),
                records,
                first_mask,
                is_terminated & ~(first_mask & in_quotes),
            ]
            yield pa.record_batch(columns, ["split", "record", "is_first", "is_whole"])
            is_first = False


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.Array]]:
    for batch in (batch for batch in batches if batch.num_rows):
        splits = batch["split"].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(splits[1:] != splits[:-1]) + 1), len(splits)]
        ):
            yield (splits[start], batch["is_inside"][start].as_py()), batch["line"][
                start:stop
            ]


def _merge_quoted_lines(
    chunks: Iterable[pa.Array], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Merge lines into records delimited by unquoted line breaks, yielding ``(records, is_terminated)`` pairs."""

    def join_lines(arrays: list[pa.Array], end_offsets: Iterable[int]) -> pa.Array:
        all_lines = pa.concat_arrays(arrays)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), all_lines),
            pa.scalar(b"\n", all_lines.type),
        )

    buffer: list[pa.Array] = []
    for lines in chunks:
        ends_in_quotes = (
            np.cumsum(pc.count_substring(lines, '"').to_numpy()) + in_quotes
        ) % 2 == 1
        in_quotes, end_offsets = ends_in_quotes[-1], np.flatnonzero(~ends_in_quotes) + 1
        if len(end_offsets):
            yield join_lines(
                [*buffer, lines], end_offsets + sum(map(len, buffer))
            ), True
        buffer = [lines[end_offsets[-1] :]] if len(end_offsets) else [*buffer, lines]
    if in_quotes:
        yield join_lines(buffer, [sum(map(len, buffer))]), False


def _checked(records: DataFrame, path: str) -> DataFrame:
    record = F.col("record")
    trimmed = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    error_message = F.concat(
        F.lit(f"{path} has a quote in the midst of a field, near: "),
        F.left(record, F.lit(200)),
    )
    validated = F.when(
        ~record.contains("\n") | record.rlike(_VALID_RECORD_PATTERN), record
    ).otherwise(F.raise_error(error_message))
    return (
        records.withColumn("record", trimmed)
        .filter(record != "")
        .withColumn("record", validated)
    )
