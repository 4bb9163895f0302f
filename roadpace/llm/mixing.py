"""Mixing sources to target weights.

Each source's documents form one stream of words, packed into blocks of equal
length.  A source gives as many words as its target says: whole passes over its
blocks, then part of one more pass in pseudorandom order.  Each block drawn goes
to a random output shard, so a shard's counts by source follow a multinomial
law while every source's total is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpace.llm.words import words
from roadpace.session import reliable_checkpoint

BLOCK_WORDS, SHARD_BLOCKS, MOST_REPEATS = 512, 4096, 3
#: Documents whose places are summed in one task, and draws that one row expands into.
RUN_DOCUMENTS, RUN_DRAWS = 20_000, 8_192
SHUFFLE_ROUNDS = 24


def targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the words to take of each as ``target``.

    The words of all sources are shared out by weight.  No target passes
    ``most_repeats`` times its source's size; what is cut off goes to the others by
    weight, until none is above.  The sources that fill up first come first when
    ordered by size over weight, so running sums over one row per source find the
    share at which the rest is spent.
    """
    cap = most_repeats * F.col("source_size")
    order = [F.col("_fill"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("_fill", cap / F.col("weight")).withColumn("_share", share)
        .withColumn("_share", F.min(F.when(F.col("_share") <= F.col("_fill") * (1 + 1e-12), F.struct("_fill", "_share"))).over(everything)["_share"])
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("_share") * F.col("weight"), cap)))
        .drop("_fill", "_share")
    )


def permuted(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to n-1: in each round an index may swap with the one it pairs with."""
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(key, r, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.when(n > 1, F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)).otherwise(index)


def sized(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``copy``, ``source`` and ``size`` in words of every document; ``copy`` numbers the rows that share a ``doc_id``."""
    rows = documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("_text"))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size", "_text"))).drop("_text")


def plan_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per source: its size, target and what that means in words, blocks and draws."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    take = F.round("target").cast("long")
    size = F.greatest(F.col("source_size"), F.lit(1))
    return (
        targets(weighted)
        .withColumns({"source_no": F.xxhash64("source", F.col("source").isNull()), "blocks": F.ceil(F.col("source_size") / BLOCK_WORDS), "full_blocks": F.floor(F.col("source_size") / BLOCK_WORDS), "passes": F.floor(take / size), "rest": take % size})
        .withColumn("draws", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    )


def draws(sources: DataFrame, seed: int = 0) -> DataFrame:
    """One row per block drawn: ``source_no``, ``pass``, ``block``, ``words`` taken from its start, and the output ``shard``.

    The short block at the end of a source comes last in every pass, so only the
    very last draw has to be cut for the total to be exact.
    """
    shards = F.greatest(F.lit(1), F.ceil(F.sum("draws").over(Window.partitionBy()) / SHARD_BLOCKS))
    runs = sources.withColumn("shards", shards).filter("draws > 0").withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(RUN_DRAWS).cast("long"))))
    # Few small rows stand for much work: with a stated number of partitions Spark doesn't merge them into one task.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "source_no", "_from").withColumn("slot", F.explode(F.sequence("_from", F.least(F.col("_from") + RUN_DRAWS - 1, F.col("draws") - 1))))
    index = F.col("slot") % F.col("blocks")
    key = F.xxhash64(F.lit(seed), "source_no", "pass")
    return (
        slots.withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
        .select(
            "source_no", "pass",
            F.when(index < F.col("full_blocks"), permuted(index, F.col("full_blocks"), key)).otherwise(index).alias("block"),
            F.when(F.col("pass") < F.col("passes"), BLOCK_WORDS).otherwise(F.least(F.lit(BLOCK_WORDS), F.col("rest") - index * BLOCK_WORDS)).alias("words"),
            F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("shards")).alias("shard"),
        )
    )


def packed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """The parts of documents that each block holds: ``source_no``, ``block``, ``offset`` in it, ``doc_id``, ``copy``, ``first_word``, ``n_words``.

    Documents are dealt into runs by a hash of their id.  Sums of whole runs, then
    sums within a run, give each its place, so no task orders a whole source.
    """
    runs = max(1, sizes.count() // RUN_DOCUMENTS)
    rows = sizes.join(sources.select("source", "source_no").withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.filter("size > 0").withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source_no", "run").agg(F.sum("size").alias("n")).withColumn(
        "run_start", F.coalesce(F.sum("n").over(before("source_no").orderBy("run")), F.lit(0))).drop("n")
    placed = rows.join(starts, ["source_no", "run"]).withColumn(
        "start", F.col("run_start") + F.coalesce(F.sum("size").over(before("source_no", "run").orderBy("doc_id", "copy")), F.lit(0)))
    end = F.col("start") + F.col("size")
    begins = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    return (
        placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
        .select("source_no", "block", (begins - F.col("block") * BLOCK_WORDS).alias("offset"), "doc_id", "copy", (begins - F.col("start")).alias("first_word"),
                (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - begins).alias("n_words"))
    )


def mix(sizes: DataFrame, weights: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mixture as parts of documents (``doc_id``, ``copy``, ``pass``, ``shard``, ``first_word``, ``n_words``), and the plan by source.

    ``sizes`` comes from :func:`sized`; ``weights`` has a positive ``weight`` for each
    ``source``, null included.  Documents without words give nothing.  The same
    rows and seed give the same mixture.
    """
    sources = plan_sources(sizes, weights)
    taken = F.least(F.col("n_words"), F.col("words") - F.col("offset"))
    parts = packed(sizes, sources).join(draws(sources, seed), ["source_no", "block"]).withColumn("n_words", taken).filter("n_words > 0")
    return parts.select("doc_id", "copy", "pass", "shard", "first_word", "n_words"), sources


def cyclic_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, 3 and again, for the sources in code point order with null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return documents.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def mix_texts(documents: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The mixture as documents: a row for each pass that takes words of a document, with just these words as its text.

    Other columns stay as they are; ``n_chars``, where there is one, is counted
    anew.  Words keep the white space before them.
    """
    sizes = reliable_checkpoint(sized(documents), "sizes")
    parts, _ = mix(sizes, weights if weights is not None else cyclic_weights(sizes), seed)
    by_pass = parts.groupBy("doc_id", "copy", "pass").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"))
    by_pass = by_pass.withColumnsRenamed({"doc_id": "_doc_id", "copy": "_copy", "pass": "_pass"})
    size, order = F.size(words(F.col("text"))), Window.partitionBy("doc_id").orderBy("source", "_size", F.xxhash64("text"))
    rows = documents.withColumn("_size", size.cast("long")).withColumn("_n", F.row_number().over(order))
    # Cut behind each word: every piece is a word with the white space before it.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(F.col("_pieces"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), "")
    whole = F.aggregate("_parts", F.lit(0).cast("long"), lambda n, p: n + p["n_words"]) == F.col("_size")
    mixed = rows.join(by_pass, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_n") == F.col("_copy")))
    mixed = mixed.withColumn("_pieces", F.when(~whole, pieces)).withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*[F.col(f"`{c}`") for c in documents.columns])


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mixture of all sources takes from every document, beside its size and its source's size and target."""
    sizes = reliable_checkpoint(sized(spark.read.parquet(f"{base}/documents.parquet")), "sizes")
    parts, sources = mix(sizes, cyclic_weights(sizes))
    taken = parts.groupBy("doc_id", "copy").agg(F.sum("n_words").alias("taken"))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).join(taken, ["doc_id", "copy"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
