"""From a table of documents to sampled token sequences.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result to the shared checkpoint folder before the next one reads it, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm import language, lines, mixing, near_duplicates, segmentation
from roadpace.llm.words import WORD_CHARACTER
from roadpace.session import reliable_checkpoint

#: Documents with so many percent of their word runs in common are copies.
COPY_PERCENT = 80
#: A document is rejected if its likeliest language has a lower probability.
LEAST_LANGUAGE_SCORE = 0.3
#: Workers outlive a stage, so what they remember of words takes memory from the others too.
REMEMBERED_EDGES = 4 << 20


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing ``lang`` is filled in."""
    identified = language.identify(docs, language.learn(docs.select("doc_id", "text", "lang")))
    kept = identified.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; one that has no word left goes."""
    left = lines.without_repeated_lines(docs)
    return left.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD_CHARACTER)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = reliable_checkpoint(near_duplicates.near_duplicates(docs, COPY_PERCENT).filter("not kept").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that a mixture by source takes, as documents; those taken twice come twice."""
    return mixing.mix_texts(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segmentation.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL), most_edges=REMEMBERED_EDGES)


STAGES = [
    ("language", known_language),
    ("repeated lines", fresh_lines),
    ("near duplicates", distinct_documents),
    ("source mixture", weighted_sources),
    ("token sequences", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
