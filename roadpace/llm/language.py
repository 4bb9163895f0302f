"""Language identification by a sparse linear model over character n-grams.

Every text becomes the shares of its character n-grams of one to three characters,
hashed into ``FEATURES`` bins and weighed by inverse document frequency over all
labelled documents.  Multinomial logistic regression, trained with
follow-the-regularised-leader and both an L1 and an L2 penalty, leaves most
weights at zero; a temperature fitted on documents kept from training turns its
outputs into honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm.arrow_runs import in_small_batches, slices

FEATURES, LONGEST = 1 << 16, 3
#: At most about so many documents of each language are trained on; every fifth of them sets the temperature.
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"
#: Letters, and numbers such as ½ that are no decimal digits.
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Model:
    """``weights``: one row of weights, inverse document frequency included, per feature; ``bias`` by language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        z = scores / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every n-gram of ``texts`` in lower case, a row for each n, and where each text begins in a row, with the end.

    A text is read with a space before and two after it; its n-grams are those that begin in it or at the space before.
    """
    padded = [f" {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(t) for t in padded])])
    codes = np.concatenate([codes, np.full(LONGEST - 1, 32, np.uint32)])
    out, value = np.empty((LONGEST, len(codes) - LONGEST + 1), np.uint32), np.zeros(len(codes) - LONGEST + 1, np.uint32)
    for n in range(LONGEST):
        value = (value + codes[n : n + len(value)] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        out[n] = value & np.uint32(FEATURES - 1)
    return out, begins


def document_frequency(documents: DataFrame) -> DataFrame:
    """``feature`` and the number ``n`` of texts that hold it; each task adds up its own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                grams, begins = ngrams([t or "" for t in part.column(0).to_pylist()])
                for a, b in zip(begins[:-1], begins[1:]):
                    held = np.zeros(FEATURES, bool)
                    held[grams[:, a:b]] = True
                    total += held
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["feature", "n"])

    return in_small_batches(documents.select("text")).mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def scores(model: Model, texts: list[str]) -> np.ndarray:
    """The model's output for each text and language: the mean weight of its n-grams."""
    grams, begins = ngrams(texts)
    table = np.ascontiguousarray(model.weights, np.float32)
    sums = sum(np.add.reduceat(table[row], begins[:-1], axis=0, dtype=np.float64) for row in grams)
    return sums / (LONGEST * np.diff(begins))[:, None] + model.bias


def train(texts: list[str], labels: list[str], idf: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, passes: int = 3) -> Model:
    """Fits the model to a sample that fits one machine, in the order given."""
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    k = len(languages)
    z, n, w = np.zeros((FEATURES + 1, k)), np.zeros((FEATURES + 1, k)), np.zeros((FEATURES + 1, k))
    fit = [i for i in range(len(texts)) if i % 5 or len(texts) < 50]

    rows, norms = [], []
    for i in fit:
        found, counts = np.unique(ngrams([texts[i]])[0], return_counts=True)
        values = counts / counts.sum() * idf[found]
        norms.append(np.linalg.norm(values))
        # Scaled to unit length while training; the bias always has value 1.
        rows.append((np.append(found, FEATURES), np.append(values / norms[-1], 1.0), y[i]))
    for _ in range(passes):
        for found, x, label in rows:
            zf, nf = z[found], n[found]
            wf = np.where(np.abs(zf) <= l1, 0.0, (np.sign(zf) * l1 - zf) / ((beta + np.sqrt(nf)) / alpha + l2))
            p = np.exp((s := x @ wf) - s.max())
            p /= p.sum()
            p[label] -= 1.0
            g = x[:, None] * p[None, :]
            sigma = (np.sqrt(nf + g * g) - np.sqrt(nf)) / alpha
            z[found], n[found] = zf + g - sigma * wf, nf + g * g
    w = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    # Texts are scored by plain shares, whose lengths differ little from text to text.
    scale = 1 / float(np.median(norms))
    model = Model(languages, w[:-1] * idf[:, None] * scale, w[-1])
    held = [i for i in range(len(texts)) if i % 5 == 0] if len(texts) >= 50 else fit
    s = scores(model, [texts[i] for i in held])
    grid = np.geomspace(0.05, 20, 120)
    loss = [-np.log(np.maximum(Model(languages, w, w[-1], t).probabilities(s)[np.arange(len(held)), y[held]], 1e-12)).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    return model


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """A model from ``labelled`` (``doc_id``, ``text``, ``lang``); None if there is nothing to learn from.

    Document frequencies cover all rows.  The regression is trained in one task on
    about ``per_language`` documents of each language, chosen by a hash of their
    ``doc_id``; only its non-zero weights come back.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    n = sum(counts.values())
    idf = np.full(FEATURES, np.log(n + 1) + 1)
    for table in document_frequency(labelled).toLocalIterator(prefetchPartitions=False):
        idf[table.feature] = np.log((n + 1) / (table.n + 1)) + 1
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen: Column = F.lit(False)
    for lang, count in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (share < per_language / count))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: r[0])
        if rows:
            model = train([r[1] for r in rows], [r[2] for r in rows], idf)
            some = np.flatnonzero(model.weights.any(axis=1))
            table = np.vstack([model.weights[some], model.bias, np.full(len(model.languages), model.temperature)])
            yield pa.RecordBatch.from_pydict({"features": pa.array([some.tolist()], pa.list_(pa.int32())), "weights": [table.ravel().tolist()], "languages": [model.languages]})

    sample = labelled.filter(chosen).select(F.xxhash64("doc_id").alias("place"), "text", "lang")
    found = sample.repartition(1).mapInArrow(fit, "features array<int>, weights array<double>, languages array<string>").collect()
    if not found:
        return None
    table = np.array(found[0].weights).reshape(-1, len(found[0].languages))
    weights = np.zeros((FEATURES, table.shape[1]))
    weights[found[0].features] = table[:-2]
    return Model(found[0].languages, weights, table[-2], float(table[-1, 0]))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and its probability ``score``.

    A null text, one without a letter, and any text if there is no model get ``und``
    with score 0.  Columns of these names are replaced; repeated rows get equal
    results.
    """
    given = [c for c in documents.columns if c not in ("lang_pred", "score")]
    documents = documents.select(*[F.col(f"`{c}`") for c in given])
    at = given.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, at, 1 << 20):
                texts = [t or "" for t in part.column(at).to_pylist()]
                known = np.array([model is not None and any(m[0].isalpha() for m in LETTER.finditer(t)) for t in texts])
                p = model.probabilities(scores(model, texts)) if model else np.zeros((len(texts), 1))
                names = np.array(model.languages if model else [UNDETERMINED], object)
                pred = np.where(known, names[p.argmax(axis=1)], UNDETERMINED)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pred, pa.string()), pa.array(np.where(known, p.max(axis=1), 0.0))], [*given, "lang_pred", "score"])

    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return in_small_batches(documents).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    model = learn(documents.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id"))))
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
