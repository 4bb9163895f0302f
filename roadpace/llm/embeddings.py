"""Near-duplicate embeddings: spherical k-means cells, and cosines within them.

Only vectors with equal labels are compared.  A label with many vectors is
divided into cells.  A vector is at home in the cell of its nearest centre and
visits every other cell that may be home to a vector close enough to link, so a
pair on a border is still found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm.arrow_runs import components, in_blocks, key_runs
from roadpace.llm.components import connected_components
from roadpace.session import reliable_checkpoint

#: Vectors that a cell should hold, and the most centres over all labels, which bounds what each task is sent.
CELL_VECTORS, MOST_CENTRES = 4000, 4096
SAMPLE_PER_CENTRE, K_MEANS_ROUNDS, BLOCK_ROWS = 64, 10, 1024


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1, each vector having the same number of components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def k_means(rows: np.ndarray, k: int) -> np.ndarray:
    """Unit centres such that each row is close in angle to one of them; begins with rows spread over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)]
    for _ in range(K_MEANS_ROUNDS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (rows @ centres.T).argmax(axis=1), rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, cell and whether it is at home there, for every cell that a vector belongs to or visits.

    If one of two vectors at this cosine is at home in another cell, the other one can be no nearer to its own centre than
    the sine times the distance between both centres, so no pair is missed.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * centres @ centres.T))
    reach = math.sqrt(1 - min(1.0, max(0.0, cosine)) ** 2)
    visits = near[np.arange(len(near)), home][:, None] - near <= reach * apart[home] + 1e-9
    visits[np.arange(len(near)), home] = True
    row, cell = np.nonzero(visits)
    return row, cell, home[row] == cell


def learn_centres(distinct: DataFrame, cosine: float) -> dict[tuple[str, int], np.ndarray]:
    """Centres for each label and dimension with more vectors than a cell should hold, from a bounded sample.

    There are none where vectors would visit so many cells that comparing all pairs takes less.
    """
    sizes = distinct.groupBy("label", "dimension").count().filter(F.col("count") > CELL_VECTORS).orderBy(F.desc("count")).limit(MOST_CENTRES // 2).collect()
    if not sizes:
        return {}
    total = sum(r["count"] for r in sizes)
    wanted = {(r.label, r.dimension): max(2, min(math.ceil(r["count"] / CELL_VECTORS), MOST_CENTRES * r["count"] // total)) for r in sizes}
    plan = distinct.sparkSession.createDataFrame([(*key, k, k * SAMPLE_PER_CENTRE / r["count"]) for (key, k), r in zip(wanted.items(), sizes)], "label string, dimension int, k int, share double")
    share = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        rows = unit_vectors(table.column("vector").combine_chunks())
        centres = k_means(rows, table.column("k")[0].as_py())
        found = pa.table({"label": [key[0]], "dimension": pa.array([key[1]], pa.int32()), "centres": [centres.ravel().tolist()]})
        compared = np.bincount(cells(rows, centres, cosine)[1]).astype(float) ** 2
        return found if compared.sum() < len(rows) ** 2 else found.slice(0, 0)

    sample = distinct.join(plan, ["label", "dimension"]).filter(share < F.col("share")).select("vec_id", "vector", "label", "dimension", "k")
    found = sample.groupBy("label", "dimension").applyInArrow(fit, "label string, dimension int, centres array<double>").collect()
    return {(r.label, r.dimension): np.array(r.centres).reshape(-1, r.dimension) for r in found}


def near_duplicates(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Vectors are linked when their labels are equal and their cosine in double
    precision is at least ``cosine``.  Null labels, and vectors that are null, empty, zero or hold
    a null or non-finite component, link with nothing; nor do vectors of different dimension.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    in reach.  Equal vectors are compared once and counted as often as they occur.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = reliable_checkpoint(embeddings.select(
        F.col("vec_id").cast("long"), F.when(F.col("label").isNotNull() & sound, F.struct(F.col("label").cast("string").alias("label"), value.alias("vector"))).alias("item")
    ).withColumn("key", F.when(F.col("item").isNotNull(), F.sha2(F.to_json("item"), 256))), "vectors")
    distinct = reliable_checkpoint(
        rows.filter("key is not null and vec_id is not null").groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("item").alias("item"))
        .select("key", "vec_id", "copies", "item.label", "item.vector", F.size("item.vector").alias("dimension")), "distinct-vectors")
    shared = embeddings.sparkSession.sparkContext.broadcast(learn_centres(distinct, cosine))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, dimensions = np.array(batch.column(3).to_pylist(), object), batch.column(4).to_numpy()
            for key in set(zip(labels, dimensions)):
                own = np.flatnonzero((labels == key[0]) & (dimensions == key[1]))
                part = batch.take(pa.array(own))
                centres = shared.value.get(key)
                row, cell, home = cells(unit_vectors(part.column(2)), centres, cosine) if centres is not None else (np.arange(len(own)), np.zeros(len(own), int), np.ones(len(own), bool))
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell.astype(np.int32)), pa.array(home)], [*batch.schema.names, "cell", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in key_runs(batches):
            for a, b in zip(starts[:-1], starts[1:]):
                part = table.slice(a, b - a)
                ids, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
                side, home = part.column("side").to_numpy(), part.column("home").to_numpy(zero_copy_only=False)
                vectors = unit_vectors(part.column("vector").combine_chunks())
                linked = vectors @ vectors.T >= cosine
                np.fill_diagonal(linked, False)
                # Two blocks meet once; within a block pairs count only when it meets itself.
                if side.any():
                    linked &= side[:, None] != side[None, :]
                n = np.where(home, (linked * copies[None, :]).sum(axis=1), 0)
                root = components(linked)
                some = np.flatnonzero((n > 0) | (root != np.arange(len(ids))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]]), pa.array(n[some])], ["a", "b", "n"])

    located = distinct.select("vec_id", "copies", "vector", "label", "dimension").mapInArrow(
        assign, "vec_id long, copies long, vector array<double>, label string, dimension int, cell int, home boolean")
    located = located.withColumn("place", F.xxhash64("label", "dimension", "cell")).select("place", "vec_id", "copies", "vector", "home")
    met = in_blocks(located, "place", F.col("vec_id"), BLOCK_ROWS).select("pair", "side", "vec_id", "copies", "vector", "home").repartition("pair").sortWithinPartitions("pair")
    found = reliable_checkpoint(met.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    joined = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    groups = (
        distinct.join(counts, F.col("vec_id") == F.col("a"), "left").join(joined, F.col("vec_id") == F.col("id"), "left")
        .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    return rows.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_copies(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of near-duplicates among all embeddings, and the one vector of each component that is kept."""
    return near_duplicates(spark.read.parquet(f"{base}/embeddings.parquet"))
