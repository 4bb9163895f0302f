"""Text files of wire lines dropped by roadside gateways.

Each file is read whole (``wholetext``) so every line keeps its file path and
1-based line number; a gateway writes one small file per sensor and
five-minute slot, so a file is a natural unit of work.  The same reader
serves batch and streaming (the file source then records processed files in
the query checkpoint, so each file is read once across restarts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Text files under ``path`` -> ``(file_path, line_no, line)``."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    whole = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    parts = F.split(F.col("value"), "\n", -1)
    # A final newline ends the last line rather than starting an empty one.
    parts = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = whole.select("file_path", F.posexplode(parts).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
