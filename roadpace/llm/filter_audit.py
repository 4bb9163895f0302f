"""How document filters act together: what each one removes, and what it would remove in any other place of the order.

All that matters about a document is the set of filters that it fails, so documents are counted by that set first.
Filters applied in turn lead through a lattice of sets, from none applied to all; each way through it is an order.  An edge adds
one filter to a set, and removes the documents that fail it and nothing in the set.  Counting the ways that reach an edge's start and
that leave its end tells how many orders take it.  The sum over edges, so weighted, gives a filter's share in the removals (its Shapley
value, times the number of orders), and each order's steps are read from the same edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpace.llm.words import words
from roadpace.session import reliable_checkpoint

#: The filters of :func:`text_failures`, then the one for repeated texts.
FILTERS = "ABCDE"


def text_failures(text: Column, word_list: Column) -> dict[str, Column]:
    """Whether a text is too short (A), repeats its words (B), is in capitals (C) or holds markup symbols (D)."""
    n_words = F.size(word_list)
    return {
        "A": n_words < 100,
        "B": F.size(F.array_distinct(word_list)) * 100 < n_words * 80,
        "C": (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) * 100 > F.length(text) * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``failed``, a number with bit i set for the i-th of ``FILTERS``.

    The last filter fails a text that a document with a smaller ``doc_id`` has too.
    """
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failures = text_failures(F.col("text"), F.col("words"))
    bits = sum((F.when(failures[name], 1 << i).otherwise(0) for i, name in enumerate(FILTERS[:-1])), F.lit(0))
    digest = F.unhex(F.sha2("text", 256))
    judged = reliable_checkpoint(texts.withColumn("words", words(F.col("text"))).select("doc_id", "part", digest.alias("digest"), bits.alias("failed")), "failed-filters")
    # Joined by text and document: a text that very many documents share is spread over many tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeated, 1 << (len(FILTERS) - 1)).otherwise(0)).alias("failed"))


def lattice_edges(count: int) -> list[tuple[int, int, int]]:
    """Every way to add a filter to a set of others: the set, the filter's number, and how many orders take that way."""
    full = (1 << count) - 1
    arriving, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        arriving[state] = sum(arriving[state ^ 1 << f] for f in range(count) if state >> f & 1)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(count) if not state >> f & 1)
    return [(state, f, arriving[state] * leaving[state | 1 << f]) for state in range(full) for f in range(count) if not state >> f & 1]


def interactions(counts: DataFrame, filters: Sequence[str], lost: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order, for each ``part``.

    ``counts`` has ``part``, ``failed`` (a bit for each filter), ``n`` documents, and further counts named in ``lost``.  The result has a
    row for each part, ``filter_order`` and ``step`` (from 1): the documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing the filter, but removed before), ``unique_fails`` (failing only this filter), each count in ``lost`` over those removed, and
    ``shapley``, what the filter removes summed over all orders.  There are as many orders as the factorial of the number of filters.
    """
    spark, count = counts.sparkSession, len(filters)
    edges = lattice_edges(count)
    number = {(state, f): i for i, (state, f, _) in enumerate(edges)}
    removals = [(failed, i) for failed in range(1 << count) for i, (state, f, _) in enumerate(edges) if failed >> f & 1 and not failed & state]
    steps = []
    for order in itertools.permutations(range(count)):
        name, state = "".join(filters[f] for f in order), 0
        for step, f in enumerate(order, 1):
            steps.append((number[state, f], name, step))
            state |= 1 << f

    # These tables depend on the number of filters alone.
    edges = F.broadcast(spark.createDataFrame([(i, 1 << f, weight) for i, (_, f, weight) in enumerate(edges)], "edge int, bit int, weight long"))
    removals = F.broadcast(spark.createDataFrame(removals, "failed int, edge int"))
    steps = F.broadcast(spark.createDataFrame(steps, "edge int, filter_order string, step int"))

    bit = F.col("bit")
    fails = counts.withColumn("bit", F.explode(F.array(*[F.lit(1 << f) for f in range(count)]))).groupBy("part", "bit").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("failed").bitwiseAND(bit) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == bit, F.col("n")).otherwise(0)).alias("unique_fails"),
    )
    removed = counts.join(removals, "failed").groupBy("part", "edge").agg(F.sum("n").alias("removed"), *[F.sum(c).alias(c) for c in lost])
    taken = fails.join(edges, "bit").join(removed, ["part", "edge"], "left").fillna(0, ["removed", *lost])
    shares = taken.groupBy("part", "bit").agg(F.sum(F.col("weight") * F.col("removed")).alias("shapley"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")  # as many rows as there are filters
    return taken.join(shares, ["part", "bit"]).join(steps, "edge").select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *lost, "shapley")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`interactions` of the filters A to E on ``documents``, by language, with the good and the toxic documents that each step loses.

    A missing text counts as an empty one, a missing language as ``""``.  Documents without labels count as neither good nor toxic; if a document
    has several rows of labels, one that says so is enough.  Repeated documents count each time.  Other columns are ignored.  Without documents there are no rows.
    """
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"), F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    counts = failed_filters(documents).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good_lost"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic_lost"))
    return interactions(reliable_checkpoint(counts, "failure-counts"), FILTERS, ["good_lost", "toxic_lost"])


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove from the documents of each language, at every step of all orders."""
    return audit(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
