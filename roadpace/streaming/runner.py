"""Micro-batch machinery shared by the streaming jobs.

A streaming job here is ``readStream`` -> stateless parsing and streaming
de-duplication -> ``foreachBatch``.  Each micro-batch handler writes its
results under ``<sink>/<table>/batch=<id>`` with overwrite, so a batch that is
retried after a failure replaces its own output and never duplicates it; the
source offsets live in the query's checkpoint.  Small per-batch state (such
as the highest event time seen so far) is written the same way and read back,
by batch id, by the next batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import run_folder, use_utc
from ..sources import tables


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table (``<base>/<name>*.parquet``) with its schema."""
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base)


class StreamSink:
    """Folders of one streaming job: the query checkpoint and its output tables."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_folder(spark, name)
        self.checkpoint = f"{self.folder}/checkpoint"
        #: Whether the input was declared complete in this run.  What an earlier run
        #: emitted as its end is not read otherwise: its open windows go on.
        self.finished = False
        self._batches: dict[str, int | None] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, df: DataFrame, table: str, batch_id: int | str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/batch={batch_id}")

    def folders(self, table: str, column: str) -> list[str]:
        """The values of ``column`` that the folders of a table are named for."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{column}=*")
        found = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
        return [f.getPath().getName().removeprefix(f"{column}=") for f in found or []]

    def snapshot(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """What the latest batch (earlier than ``before``) wrote to a table that each batch writes whole.

        Only that batch's folder is read.  Its number is looked up once per run and then
        remembered, so the work per batch doesn't grow with the number of batches.
        """
        last = self._batches.get(table)
        if last is None or (before is not None and last >= before):
            last = max((int(b) for b in self.folders(table, "batch") if b.isdigit() and (before is None or int(b) < before)), default=None)
        if before is not None:
            self._batches[table] = before
        return self.batch(table, schema, last)

    def batch(self, table: str, schema: T.StructType, batch_id: int | str | None) -> DataFrame:
        """What one batch wrote to a table; no rows for None."""
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/batch={batch_id}")

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed batches of a table (``batch`` as a column); empty if none yet."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
        if not self.folders(table, "batch"):
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).option("basePath", self.path(table)).parquet(self.path(table))
        return rows if self.finished else rows.filter("batch <> 'final'")


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], sink: StreamSink,
        trigger: dict | None = None, key: list[str] | None = None) -> None:
    """Run a ``foreachBatch`` query to completion (``availableNow`` by default).

    The handler gets the batches that have rows.  With ``key``, it gets each delivery once, however late it is repeated: Spark keeps the
    keys in its state store.  For a long-running feed, let the session keep that store on disk (see :func:`roadpace.session.build_session`).
    """
    use_utc(sink.spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the state store is asked once, whatever the handler does
        if not batch.isEmpty():
            handler(batch, batch_id)
        batch.unpersist()

    query = (
        (stream.dropDuplicates(key) if key else stream).writeStream.foreachBatch(handle)
        .option("checkpointLocation", sink.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet",
          mode: str = "append", wait: bool = False):
    """Start a streaming DataFrame into a file sink with a checkpoint.

    The checkpoint records source offsets and state, so a restart resumes where
    the previous run committed and the sink never holds a batch twice.
    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set, e.g.
    ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``.
    """
    use_utc(df.sparkSession)
    writer = (
        df.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**(trigger or {"availableNow": True}))
    )
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query
