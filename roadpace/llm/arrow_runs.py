"""Helpers for functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Texts are handed to Python about so many bytes at a time.
BATCH_BYTES = 4 << 20


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows`` with the session set to hand them to Python in batches of ``BATCH_BYTES``.

    Spark's own limit is 64 MB, which every running task holds several times over, outside the JVM's heap.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows


def slices(batch: pa.RecordBatch, texts: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the strings in column ``texts`` of a slice add up to about ``most_bytes``; a longer one stands alone."""
    sizes = batch.column(texts).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset + 1 : sizes.offset + len(sizes) + 1]
    begin = 0
    while begin < len(batch):
        start = ends[begin - 1] if begin else ends[0] - len(sizes[0].as_py())
        stop = max(begin + 1, int(np.searchsorted(ends, start + most_bytes, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroups batches sorted by their first column, a long, so that no key is cut.

    Yields tables with the places where their keys begin, and the end.  Holds one
    batch and one key's rows at most.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() == keys[0] == keys[-1]:
            held.append(batch)
            continue
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if whole := held + ([batch.slice(0, last)] if last else []):
            yield _with_starts(whole)
        held = [batch.slice(last)]
    if held:
        yield _with_starts(held)


def _with_starts(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def in_blocks(rows: DataFrame, key: str, member: Column, block_rows: int) -> DataFrame:
    """Deals the rows of each key out so that any two of them meet in a task of at most about ``2 * block_rows`` rows.

    Adds ``pair``, a long that names the meeting, and ``side``: 0 for the rows of a meeting's
    first block, 1 for those of its second.  A key with few rows is one block that
    meets itself, with side 0 alone.  Keys with one row are left out.
    """
    counts = rows.groupBy(key).count().filter("count > 1").select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("_n"))
    own = F.pmod(F.hash(member, F.lit(17)), F.col("_n"))
    return (
        rows.join(counts, key).withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumns({"pair": F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")), "side": (F.col("_own") > F.col("_other")).cast("int")})
        .drop("_own", "_other", "_n")
    )


def components(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each one reaches, given a symmetric matrix of links."""
    n = len(linked)
    label, ids = np.arange(n), np.arange(n)
    while True:
        least = np.where(linked, label[None, :], n).min(axis=1, initial=n)
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
