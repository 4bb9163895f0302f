"""Near-duplicate documents by MinHash.

Documents with equal shingle sets are one candidate.  Banded minima of universal
hashes propose which candidates to compare, whole signatures drop chance
meetings, and the full sets of what remains decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm.arrow_runs import components, in_blocks, in_small_batches, key_runs, slices
from roadpace.llm.components import connected_components
from roadpace.llm.shingles import mixed, shingle_sets
from roadpace.session import reliable_checkpoint

SHINGLE_WORDS, ROWS = 5, 4
#: The probability that two documents at the least similarity share no band.
MISSED = 1e-5
BLOCK_ROWS = 512


def bands_for(similarity: float) -> int:
    """How many bands two documents of this similarity need to meet in one, but for a probability of ``MISSED``."""
    alike = similarity**ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


def minima(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The smallest value of each universal hash over a set."""
    a = mixed(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    b = mixed(np.arange(1001, bands * ROWS + 1001, dtype=np.uint64))
    least = np.full(len(a), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(shingles), 4096):
        values = (a[:, None] * shingles[None, i : i + 4096] + b[:, None]) >> np.uint64(32)
        np.minimum(least, values.min(axis=1).astype(np.uint32), out=least)
    return least


def signatures(documents: DataFrame, bands: int, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, null for none) and ``signature`` of every text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(part.column(1), shingle_words)
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                signed = [minima(s, bands).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(signed, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])

    return in_small_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, signature binary")


def _meetings(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Rows of equal ``key`` dealt into blocks and sorted so that one task sees each two blocks together."""
    return in_blocks(rows, key, F.col("doc_id"), BLOCK_ROWS).select("pair", "side", "doc_id", content).repartition("pair").sortWithinPartitions("pair")


def _spanning(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Enough of the links to hold each connected group together."""
    root = components(linked)
    outer = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[outer]), pa.array(ids[root[outer]])], ["a", "b"])


def candidate_links(signed: DataFrame, similarity: float) -> DataFrame:
    """Links between documents that share a band and whose signatures don't rule out ``similarity``; each group is held together, not spelled out."""
    n_bands = bands_for(similarity)
    # Signatures agree in a share of their minima that lies within four standard deviations of the true similarity.
    margin = 4 * (similarity * (1 - similarity) / (n_bands * ROWS)) ** 0.5

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            if len(batch):
                minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, n_bands, ROWS).astype(np.uint64)
                keys = mixed((minima * weights).sum(axis=2, dtype=np.uint64) + mixed(np.arange(n_bands, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), n_bands)), pa.array(keys.view(np.int64).ravel())], ["doc_id", "band"])

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = (similarity - margin) * n_bands * ROWS
        for table, starts in key_runs(batches):
            ids = table.column(2).to_numpy()
            minima = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint32).reshape(len(ids), -1)
            for a, b in zip(starts[:-1], starts[1:]):
                own = minima[a:b]
                if b - a > 1:
                    alike = np.zeros((b - a, b - a), np.uint16)
                    for k in range(own.shape[1]):
                        alike += own[:, None, k] == own[None, :, k]
                    yield _spanning(ids[a:b], alike >= least)

    met = signed.select("doc_id", "signature").mapInArrow(bands, "doc_id long, band long")
    shared = met.join(met.groupBy("band").count().filter("count > 1").select("band"), "band").join(signed.select("doc_id", "signature"), "doc_id")
    return _meetings(shared, "band", "signature").mapInArrow(agree, "a long, b long")


def confirmed_links(documents: DataFrame, clusters: DataFrame, percent: int, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Links within ``clusters`` (``doc_id``, ``cluster``) between documents whose full sets have ``percent`` of their union in common."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found = [s.tobytes() for s in shingle_sets(part.column(2), shingle_words)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.binary())], ["doc_id", "cluster", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_runs(batches):
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1:
                    part = table.slice(a, b - a)
                    yield _spanning(part.column(2).to_numpy(), similar([np.frombuffer(x, np.uint64) for x in part.column(3).to_pylist()], percent))

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(clusters, "doc_id").select("doc_id", "cluster", "text")
    return _meetings(in_small_batches(texts).mapInArrow(sets, "doc_id long, cluster long, shingles binary"), "cluster", "shingles").mapInArrow(compare, "a long, b long")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets, none empty, have at least ``percent`` of their union in common, each against all."""
    sizes = np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(places.max() + 1, np.int64)
    linked = np.zeros((len(sets), len(sets)), bool)
    for i, (begin, size) in enumerate(zip(begins, sizes)):
        own = places[begin : begin + size]
        marked[own] = 1
        common = np.add.reduceat(marked[places], begins)
        linked[i] = 100 * common >= percent * (sizes + size - common)
        marked[own] = 0
    return linked


def near_duplicates(documents: DataFrame, percent: int = 85, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of runs of ``shingle_words`` words (all words, if
    fewer) have ``percent`` of their union in common; a component bears its smallest ``doc_id``,
    which is kept.  A text without words is linked with nothing.  Rows that repeat a
    ``doc_id`` are one node: each gets the component of them all.  Two documents at the
    least similarity meet in some band with a probability above 0.99999.
    """
    signed = reliable_checkpoint(signatures(documents, bands_for(percent / 100), shingle_words), "signatures")
    first = reliable_checkpoint(signed.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.min("signature").alias("signature")), "distinct-sets")
    distinct = first.select(F.col("first").alias("doc_id"), "signature")
    near = connected_components(candidate_links(distinct, percent / 100))
    clusters = near.union(near.select("component", "component").distinct()).toDF("doc_id", "cluster")
    found = connected_components(confirmed_links(documents, clusters, percent, shingle_words))
    groups = first.join(found, F.col("first") == F.col("id"), "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    return signed.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to, and the one document of each that is kept."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
