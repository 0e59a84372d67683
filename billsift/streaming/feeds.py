"""Tables read as streams, and micro-batch outputs that stay exactly-once across restarts.

A landing table is a folder of Parquet files that grows as files arrive (a single Parquet file is
streamed through its folder, filtered by name). Progress lives in the stream's checkpoint folder;
each micro-batch writes its rows to a folder named after its batch id, replacing what a failed
earlier attempt of the same batch may have left, so a replayed batch never counts twice. Readers
see the union of all batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from billsift.plans.storage import exists, is_directory

BATCH_COL = "batch"


def table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet table at ``path`` (a folder of files, or one file) as a streaming DataFrame.

    The schema is taken once from the table's footers; new files must share it.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def run_available(
    stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process every row that has landed so far in micro-batches, then stop.

    A restart with the same ``checkpoint`` resumes after the last committed batch; a batch that
    was cut short is run again with the same id and the same rows.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``base``, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{base}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """All micro-batch rows written under ``base`` (none yet gives an empty table)."""
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(with_batch).parquet(base).drop(BATCH_COL)
