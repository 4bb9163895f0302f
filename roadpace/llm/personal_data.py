"""Finding personal data: identifiers with a known form, and others that stand where those stand.

Patterns find e-mail and IP addresses, card and phone numbers.  These seeds show in which words people wrap such data: "call me at",
"card no".  Each mention of a seed or of another word with a digit is linked to the words around it, its contexts.  Spark scores this graph
in rounds: a context is as good as the share of its different mentions that are known to be of one kind, and what stands in good contexts becomes
known in turn and lends its weight to its other contexts.  Words with a digit that stand in a context with a high score in the end are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm.arrow_runs import slices
from roadpace.session import reliable_checkpoint

KINDS = ["email", "ip", "card", "phone"]
# Possessive runs, each taken whole with or without what must follow: no text needs more than one pass.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
NUMBERS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word, and whether it holds a digit.
WORD = re.compile(r"[^\s0-9]*+(?:([0-9])\S*+)?")
DIGIT = re.compile("[0-9]")
#: Contexts are looked for among so many characters on each side, in which case, punctuation at the ends and the value of digits don't matter.
AROUND = 80
EDGES = "\"'`.,;:!?()[]{}<>|*#$%&_-=/\\"

#: A context needs so many different mentions of one kind, and that share of all its mentions, to tell of others.
LEAST_MENTIONS, LEAST_SCORE, ROUNDS = 3, 0.8, 3
#: Shorter words, without their punctuation, don't tell one person from others.
SHORTEST = 5

SPANS = "array<struct<start: int, kind: int, end: int>>"
MENTIONS = "array<struct<start: int, kind: int, end: int, mention: string, contexts: array<string>>>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of all identifiers whose form gives them away, by start."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in NUMBERS.finditer(text) if m[1] and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def other_numbers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, None, int]]:
    """Start and end, without punctuation around them, of the words with a digit that no identifier of a known form touches."""
    begin = 0
    for start, _, end in [*known, (len(text), 0, len(text))]:
        if begin < start and DIGIT.search(text, begin, start):
            for m in WORD.finditer(text, begin, start):
                if m[1] and (m.end() < start or start == len(text)) and (m.start() > begin or not begin):
                    left = m.end() - len(m[0].lstrip(EDGES))
                    yield left, None, left + len(m[0].strip(EDGES))
        begin = max(begin, end)


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a place, and the words on both sides of it; an end of the text counts as a word."""
    plain = lambda words: [DIGIT.sub("0", w.strip(EDGES).lower()) or w for w in words]
    before = ["^", "^", *plain(text[max(0, start - AROUND):start].split()[-2:])]
    after = [*plain(text[end:end + AROUND].split()[:2]), "$"]
    return [f"{before[-2]} {before[-1]} _", f"{before[-1]} _ {after[0]}"]


def mentions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` of identifiers with known forms, and ``mentions`` of them and of other words with a digit, for each row of ``documents``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            spans, named = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = known_forms(text)
                spans.append(known)
                named.append([(s, kind, e, text[s:e].lower(), contexts(text, s, e)) for s, kind, e in [*known, *other_numbers(text, known)]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span_type), pa.array(named, mention_type)], ["doc_id", "spans", "mentions"])

    span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
    span_type = pa.list_(pa.struct(span))
    mention_type = pa.list_(pa.struct([*span, ("mention", pa.string()), ("contexts", pa.list_(pa.string()))]))
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(found, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}, mentions {MENTIONS}")


def telling_contexts(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``context``, ``kind`` and ``score`` of the contexts that tell of a kind of personal data.

    ``links`` has a row for each ``context`` and different ``mention`` in it, with the ``kind`` of those that are known.  In every round a context's score for a kind is the share
    of its mentions that are of it, each counting as much as it is known, with one unknown mention added.  An unknown mention counts as
    one minus the product of what its telling contexts leave open.
    """
    totals = links.groupBy("context").agg(F.count("*").alias("all"))
    known = links.filter("kind is not null").withColumn("weight", F.lit(1.0))
    unknown = links.filter("kind is null").select("context", "mention")
    learnt = known
    for turn in range(rounds):
        told = learnt.groupBy("context", "kind").agg(F.count("*").alias("members"), F.sum("weight").alias("weight"))
        scored = told.filter(F.col("members") >= LEAST_MENTIONS).join(totals, "context").withColumn("score", F.col("weight") / (F.col("all") + 1))
        telling = reliable_checkpoint(scored.filter(F.col("score") >= LEAST_SCORE).select("context", "kind", "score"), "telling-contexts")
        if turn == rounds - 1 or telling.isEmpty():
            break
        weights = unknown.join(telling, "context").groupBy("mention", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("score"))))).alias("weight"))
        learnt = known.unionByName(unknown.join(reliable_checkpoint(weights, "mention-weights"), "mention"))
    return telling


def find(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of each row of ``documents``: what has a known form, and all that was found.

    Spans are structures of ``start``, ``kind`` (its place in ``KINDS``) and ``end`` in characters, in order.  A null text has none.  Repeated rows stay; in the
    graph, a mention in the same context counts once however many documents hold it.  Other columns are ignored.
    """
    seen = reliable_checkpoint(mentions(documents).withColumn("row", F.monotonically_increasing_id()), "mentions")
    each = seen.select("row", F.inline("mentions"))
    links = each.select(F.explode("contexts").alias("context"), "mention", "kind").groupBy("context", "mention").agg(F.min("kind").alias("kind"))
    # A context with fewer mentions never tells of others.
    links = reliable_checkpoint(links, "links")
    several = links.groupBy("context").count().filter(F.col("count") >= LEAST_MENTIONS).select("context")
    telling = telling_contexts(reliable_checkpoint(links.join(several, "context"), "shared-contexts"))

    others = each.filter(f"kind is null and length(mention) >= {SHORTEST}").select("row", "start", "end", F.explode("contexts").alias("context"))
    best = others.join(telling, "context").groupBy("row", "start", "end").agg(F.max(F.struct("score", -F.col("kind"))).alias("best"))
    added = best.groupBy("row").agg(F.collect_list(F.struct("start", (-F.col("best.col2")).alias("kind"), "end")).alias("added"))
    added = reliable_checkpoint(added, "added-spans")
    return seen.join(added, "row", "left").select("doc_id", F.col("spans").alias("base"), F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast(SPANS)))).alias("spans"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """How many e-mail and IP addresses, card and phone numbers every document holds by their form, and where these and others found by context stand."""
    def written(spans: str):
        name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s.kind), s.start, s.end)), ",")

    def counted(number: int):
        return F.size(F.filter("base", lambda s: s.kind == number)).cast("long").alias(f"n_{KINDS[number]}")

    found = find(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", *map(counted, range(len(KINDS))), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
