"""Read tables as file streams and run streaming queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartloom.session import JOB_SETTINGS, apply_default_settings
from chartloom.sources.schemas import get_table_schema
from chartloom.sources.tables import resolve_table_path
from chartloom.sources.workspace import Workspace
from chartloom.streaming.changes import append_changes, get_latest_rows, read_changes

FILES_PER_BATCH = 1_000

# Late rows are always accepted, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, root: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files from ``root/<table>.parquet`` using the table's declared schema."""
    apply_default_settings(spark, JOB_SETTINGS | STREAM_SETTINGS)
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory, so use a glob pattern to also support single-file tables.
    return reader.parquet(
        resolve_table_path(spark, root, table).removesuffix(".parquet") + "{.parquet}"
    )


def process_available_files(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Process all files not yet recorded in the checkpoint ``checkpoints/<name>``, then stop."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{workspace.root}/checkpoints/{name}"
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], workspace: Workspace, name: str
) -> DataFrame:
    """Run a streaming aggregation on available data, upsert it into the table ``name`` by ``keys`` and return it.

    Running aggregates are kept in Spark's state store, and each micro-batch writes only the keys it changed.
    """
    folder = f"{workspace.root}/{name}"
    writer = agg_df.writeStream.outputMode("update")
    process_available_files(
        writer.foreachBatch(
            lambda batch_df, batch_no: append_changes(batch_df, batch_no, folder)
        ),
        workspace,
        name,
    )
    return get_latest_rows(read_changes(workspace.spark, folder, agg_df.schema), keys)
