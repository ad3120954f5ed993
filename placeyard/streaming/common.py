"""Shared plumbing: file-stream sources, restartable foreachBatch sinks.

Every sink writes a micro-batch's contribution to ``<sink>/batch_id=<n>`` with overwrite, so
a batch replayed after a failure replaces its own partial output instead of adding to it.
Readers combine the batch folders; the streaming checkpoint records which input files each
batch consumed, so a restart neither repeats nor skips input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


FILES_PER_BATCH_CONF = "spark.placeyard.stream.filesPerBatch"
# A batch costs seconds of its own, so it takes many small files.
BYTES_PER_BATCH = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file source under a declared schema.

    ``path`` may name a single Parquet file or a dataset folder; written as a pattern that only
    it matches, the file source accepts both, and new files landing in the folder are picked up by later batches.
    Batch size is ``files_per_batch``, else the session setting, else as many files as ``BYTES_PER_BATCH`` hold.
    """
    name = path.rstrip("/")
    per_batch = files_per_batch or spark.conf.get(FILES_PER_BATCH_CONF, None)
    limit = ("maxFilesPerTrigger", int(per_batch)) if per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.schema(schema).option(*limit).parquet(f"{name[:-1]}[{name[-1]}]")


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(rows: DataFrame, sink: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all when ``before`` is None); empty if none yet."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(sink)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)
    return rows if before is None else rows.where(F.col("batch_id") < before)
