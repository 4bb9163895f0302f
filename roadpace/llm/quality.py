"""Quality rules for documents: a table of thresholds compiled into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm.words import WORD_CHARACTER, bind, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as at by from or an are was this "
    "der die das und ist von zu den mit sich auf für im nicht ein eine "
    "le la les et de des un une est que dans pour sur du en "
    "el los las y del una por con para es se no su al lo"
).split()

#: (measure, least, most): a document is kept if each measure lies within its bounds; None sets no bound.
RULES = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words", 2, None),
    ("repeated_line_share", None, 0.3),
    ("bullet_line_share", None, 0.9),
    ("ellipsis_line_share", None, 0.3),
)
LEAST_WORDS, REPEAT_WINDOW, MOST_REPEATED_PERCENT = 20, 8, 30


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds at least twice.

    Windows are compared by 64-bit hash.  Only a text with a repeated window sorts
    its windows; the words covered follow from the sorted places of repeated ones.
    """
    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    def covered(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        steps = bind(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(tokens) > window, bind(F.transform(tokens, lambda t: F.xxhash64(t)), count)).otherwise(0).cast("long")


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a struct column ``measures``: everything the rules look at."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD_CHARACTER))
    share = lambda part, of: F.when(of > 0, part / of).otherwise(0.0)
    counted = documents.withColumns({"_words": words(whole), "_lines": lines}).withColumns({
        "_n": F.size("_words").cast("long"),
        "_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "_n_lines": F.size("_lines"),
        "_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_repeat": repeated_words(F.col("_words")),
        "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "_bullets": F.size(F.filter("_lines", lambda x: x.rlike(r"^\s*[-*•]"))),
        "_ellipses": F.size(F.filter("_lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))),
    })
    return counted.select(*[F.col(f"`{c}`") for c in documents.columns], F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"), F.col("_repeat").alias("n_repeat_words"),
        share(F.col("_chars"), F.col("_n")).alias("mean_word_length"), share(F.col("_symbols"), F.col("_n")).alias("symbols_per_word"),
        F.col("_stops").alias("stop_words"), share(F.col("_dup_lines"), F.col("_n_lines")).alias("repeated_line_share"),
        share(F.col("_bullets"), F.col("_n_lines")).alias("bullet_line_share"), share(F.col("_ellipses"), F.col("_n_lines")).alias("ellipsis_line_share"),
    ).alias("measures"))


def judge(documents: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """``documents`` with ``measures``, ``base_failed``, ``failed_rules`` and ``kept``.

    A document fails the base with fewer than 20 words or with more than 30% of
    its words in repeated runs of eight.  A null or empty text has no words, so it
    fails.  Columns of those names in ``documents`` are replaced; repeated rows are
    judged alike.
    """
    given = [c for c in documents.columns if c not in ("measures", "base_failed", "failed_rules", "kept")]
    m = lambda name: F.col(f"measures.{name}")
    broken = [
        F.when(F.coalesce((m(name) < least) if least is not None else F.lit(False), F.lit(False))
               | F.coalesce((m(name) > most) if most is not None else F.lit(False), F.lit(False)), F.lit(name))
        for name, least, most in rules
    ]
    judged = measure(documents.select(*[F.col(f"`{c}`") for c in given]), text).withColumns({
        "base_failed": (m("n_words") < LEAST_WORDS) | (100 * m("n_repeat_words") > MOST_REPEATED_PERCENT * m("n_words")),
        "failed_rules": F.array_compact(F.array(*broken)),
    })
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return judge(documents).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept", "failed_rules")
