"""Operators on texts, each against a plain model of what it must return.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpace.llm import language, lines, near_duplicates, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the river runs past the old mill and on to the sea where small boats wait for the evening wind that never comes in summer"
ODD = [None, "", " \n\t", "word", "é" * 5000, "a b c", "# * | <x>", PROSE, PROSE, (PROSE + "\n") * 3, ("one two three four five six seven eight nine " * 4000), PROSE + " again and again"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(7, PROSE, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def repeated(words):
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)})


def test_quality_counts(odd):
    for row in quality.judge(odd).collect():
        text = row.text or ""
        words = WORD.findall(text)
        held = [x for x in text.split("\n") if WORD.search(x)]
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (m.n_dup_lines, m.n_repeat_words) == (len(held) - len(set(held)), repeated(words))
        assert row.base_failed == (len(words) < 20 or 100 * repeated(words) > 30 * len(words))
    kept = {r.doc_id for r in quality.judge(odd).filter("kept").collect()}
    assert kept == {7, 8, 11}


def test_near_duplicates_match_pairwise_comparison(spark, odd):
    base = PROSE.split()
    variants = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (0, 1, 23)] + [" ".join(base[:22]), PROSE.upper()]
    texts = ODD + variants
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_copies_at_four_fifths_in_common_go(spark):
    base = [f"{i}-{k}" for i in range(40) for k in range(54)]
    texts = [" ".join(base[i * 54 : i * 54 + 54]) for i in range(40)]
    changed = [" ".join([*t.split()[:25], "changed", *t.split()[26:]]) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts + changed)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()} == set(range(40))
    for similarity in (0.5, 0.8, 0.85, 0.95):
        assert (1 - similarity**near_duplicates.ROWS) ** near_duplicates.bands_for(similarity) <= 1e-5
    assert near_duplicates.bands_for(1.0) == 1


def test_edit_distance_agrees_with_the_built_in_one(spark):
    pairs = spark.range(2000).select(
        *[F.concat_ws("", *[F.substring(F.lit("abé"), (F.pmod(F.xxhash64("id", F.lit(k), F.lit(side if k > 6 else 0)), F.lit(4))).cast("int"), 1) for k in range(9)]).alias(name)
          for side, name in ((1, "a"), (2, "b"))])
    for edits in (1, 2, 3):
        assert pairs.filter(lines.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_edit_distance_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(lines, "PLAIN_CHARACTERS", 0)
    test_edit_distance_agrees_with_the_built_in_one(spark)
    long = F.repeat(F.lit("ab"), 600_000)
    pair = spark.range(1).select(F.concat(long, F.lit("x"), long).alias("a"), F.concat(long, F.lit("y"), long).alias("b"))
    assert pair.filter(lines.within_edits(F.col("a"), F.col("b"), 1)).count() == 1


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(3)
    texts = []
    for i in range(400):
        line = "".join(rng.choices("abcdefgh é", k=rng.choice([20, 21, 38, 39, 40, 41, 59, 60, 79, 80, 99, 100, 101, 150, 300])))
        texts.append(line)
        for _ in range(rng.randint(1, 7)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "z", "zz", line[at] + "z"]) + line[at + 1 :]
        texts.append(line)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    near = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id + 1 = b.doc_id and a.doc_id % 2 = 0")).filter(
        "least(length(a.text), length(b.text)) >= 20 and levenshtein(a.text, b.text) <= least(5, least(length(a.text), length(b.text)) div 20)")
    expected = {r[0] for r in near.select("b.doc_id").collect()}
    assert len(expected) > 100 and {r.doc_id for r in lines.repeated_lines(docs).collect()} == expected


def test_lines_that_repeat_up_to_an_edit_go(spark):
    first, second = "a line that is long enough to count", "another line that nobody else has written"
    docs = spark.createDataFrame([
        (1, f"{first}\n{second}", 0), (2, f"short\n{first}\nshort", 0), (3, first.replace("long", "lung"), 0), (4, None, 0), (5, "", 0), (6, f"{second}!\n\nsomething new, of some length", 0),
    ], "doc_id long, text string, n_removed int")
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(docs).collect()}
    assert got == {1: (f"{first}\n{second}", 0), 2: ("short\nshort", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("\nsomething new, of some length", 1)}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_moved_segments_of_long_lines_are_written_once(spark):
    words = " ".join(f"word{i}" for i in range(60))
    lines_given = spark.createDataFrame([(1, words), (2, words.replace(" ", "-"))], "id long, line string")
    keys = {r["id"]: r["count"] for r in lines.with_segment_keys(lines_given).groupBy("id").count().collect()}
    assert keys[2] >= 18 and keys[1] <= keys[2] * 3 / 4


def test_few_other_documents_are_read_for_their_ids(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"))
    met = {r.doc_id for r in lines.may_have_id(docs, docs.filter("doc_id % 10 = 3")).filter("_met").collect()}
    assert met >= set(range(3, 20_000, 10)) and len(met) < 5000
    assert lines.may_have_id(docs, docs.limit(0)).filter("not _met").count() == 20_000


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert len(got) > 100 and sum(r.lang == r.lang_pred for r in got) > 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_a_language(spark, odd):
    assert {(r.lang_pred, r.score) for r in language.identify(odd, language.learn(odd.withColumn("lang", F.lit(None).cast("string")))).collect()} == {("und", 0.0)}
    model = language.learn(odd.withColumn("lang", F.lit("en")))
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [i for i, lang in got.items() if lang == "und"] == [0, 1, 2]
    numbers = spark.createDataFrame([(1, "½ ² ① Ⅷ"), (2, "½ x")], "doc_id long, text string")
    assert sorted((r.doc_id, r.lang_pred) for r in language.identify(numbers, model).collect()) == [(1, "und"), (2, "en")]
