"""Compressing vectors to short codes: each part of a vector becomes the number of the nearest entry of a codebook.

The codebooks are learnt by k-means in whole numbers, so that every run, however the rows are dealt out, gives the same codes.
The nearest entry is found by slicing and intersecting: an entry within a radius of a part lies within that radius in every
dimension.  The entries are sorted by each coordinate, and a bit mask tells which ones come before a place in that order; two
masks give those within a slice, and the intersection of all slices leaves few entries to measure.  The radius is the distance to an
entry that is near in one dimension, so the nearest one is always among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.session import reliable_checkpoint

#: A component becomes the whole number below so many times its value, at most ``LARGEST`` in size, which keeps squared distances within 64 bits.
SCALE, LARGEST = 4096, 1 << 27
PARTS, ENTRIES, ROUNDS = 8, 16, 6


class EntrySearch:
    """Nearest entries of a codebook of at most 64, by squared Euclidean distance; of equally near ones the first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, self.order, 0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.ptp(entries, axis=0).argmax())

    def within(self, values: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each value a mask of the entries that differ by at most ``radius`` in every dimension."""
        masks = np.full(len(values), ~np.uint64(0))
        for d in range(values.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], values[:, d] - radius, side="left")
            high = np.searchsorted(self.coordinates[:, d], values[:, d] + radius, side="right")
            masks &= self.before[high, d] & ~self.before[low, d]
        return masks

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry to each value, and its squared distance."""
        place = np.searchsorted(self.coordinates[:, self.widest], values[:, self.widest]).clip(max=len(self.entries) - 1)
        near = self.entries[self.order[place, self.widest]]
        radius = np.sqrt(((values - near) ** 2).sum(axis=1)).astype(np.int64) + 1
        masks = self.within(values, radius)
        chosen, least = np.zeros(len(values), np.int64), np.full(len(values), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks & np.uint64(1 << number))
            distance = ((values[rows] - entry) ** 2).sum(axis=1)
            closer = distance < least[rows]
            chosen[rows[closer]], least[rows[closer]] = number, distance[closer]
        return chosen, least


def whole_numbers(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """``vectors`` with ``column`` as whole numbers; those without a value, or with a null or non-finite component, go.

    So do vectors that can't be cut into equal parts.
    """
    value = F.col(column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(value, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))))
    return vectors.filter((F.size(value) > 0) & (F.size(value) % parts == 0) & finite).withColumn(column, scaled)


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Lists of one length as an array of rows, parts and positions."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1)


def part_totals(vectors: DataFrame, column: str, codebooks: np.ndarray) -> np.ndarray:
    """For every part and entry, the sums of the positions of the parts nearest to it, and their number."""
    parts, entries, size = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in codebooks]
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in filter(len, batches):
            values = _matrix(batch.column(0), parts)
            for part, search in enumerate(searches):
                chosen = search.nearest(values[:, part])[0]
                members = (chosen == np.arange(entries)[:, None]).astype(np.int64)
                sums[part, :, :size] += members @ values[:, part]
                sums[part, :, size] += members.sum(axis=1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    found = vectors.select(column).mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(codebooks.size + parts * entries, np.int64)
    for row in found.collect():  # one number for each place of the codebooks
        sums[row["place"]] = row["total"]
    return sums.reshape(parts, entries, size + 1)


def learn_codebooks(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and position within the part, from vectors of whole numbers that all have one length.

    The first ``entries`` vectors by ``key`` start them; with fewer vectors there are fewer entries, with none there is no codebook.
    In each round every entry becomes the mean, rounded down, of the parts nearest to it.  An entry without any stays.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    first = vectors.orderBy(F.col(key).asc_nulls_last(), column).limit(entries).select(column).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([row[0] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        totals = part_totals(vectors, column, codebooks)
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, column: str = "embedding") -> DataFrame:
    """``vectors`` of whole numbers with ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what the code stands for, in place of ``column``."""
    parts = len(codebooks)
    kept = [c for c in vectors.columns if c not in (column, "code", "error")]
    digits = np.array([f"{i:02x}" for i in range(64)], object)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in codebooks if len(book)]
        for batch in filter(len, batches):
            values = _matrix(batch.column(len(kept)), parts)
            found = [search.nearest(values[:, part]) for part, search in enumerate(searches)]
            code = sum((digits[chosen] for chosen, _ in found), np.full(len(batch), "", object))
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(code, pa.string()), pa.array(error)], [*kept, "code", "error"])

    rows = vectors.select(*[F.col(f"`{c}`") for c in kept], column)
    schema = vectors.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.mapInArrow(codes, schema)


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers with commas between them, in the order of the array."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of each vector in ``embedding``.

    ``label_error`` adds up the errors of all vectors with the same ``label``; those without a label count together.  Vectors that are null
    or hold a null or non-finite component are left out, as are those of another length than the first by ``vec_id``.  Repeated rows stay, and count
    each time.  Other columns are ignored.  An empty table gives an empty result.
    """
    usable = whole_numbers(vectors.select("vec_id", "label", "embedding"), "embedding", PARTS)
    usable = reliable_checkpoint(usable, "whole-vectors")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    usable = usable.filter(F.size("embedding") == (first[0] if first else 0))
    codebooks = learn_codebooks(usable)
    coded = reliable_checkpoint(encode(usable, codebooks), "vector-codes")
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    labels = reliable_checkpoint(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings as codes of eight bytes, with what each code and each label loses."""
    return compress(spark.read.parquet(f"{base}/embeddings.parquet"))
