"""The filter audit against applying every order of the filters in turn.  All texts are made up for the tests."""

import itertools
import re

import pytest

from roadpace.llm import filter_audit

UNIQUE = " ".join(f"w{i}" for i in range(120))
TEXTS = [None, "", "", "short", "SHORT", "short", "a # b", UNIQUE, UNIQUE, UNIQUE + " #", UNIQUE.upper(), "same " * 200, "Same & " * 200, UNIQUE + " é", "É" * 40]


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier,
    }


def model(documents, labels):
    failed = []
    for i, text, lang in documents:
        earlier = {t or "" for j, t, _ in documents if j < i}
        good = any(quality == 1 for j, quality, _ in labels if j == i)
        toxic = any(t == 1 for j, _, t in labels if j == i)
        failed.append((lang or "", fails(text or "", earlier), good, toxic))
    rows = {}
    for part in {f[0] for f in failed}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = [f for f in failed if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                all_failing = [f for f in failed if f[0] == part and f[1][name]]
                shares[name] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(all_failing) - len(gone), sum(sum(f[1].values()) == 1 for f in all_failing), sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def audited(spark, documents, labels):
    documents = spark.createDataFrame(documents, "doc_id long, text string, lang string").selectExpr("*", "'x' part", "1 failed")
    found = filter_audit.audit(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    result = {tuple(r[:3]): tuple(r[3:]) for r in found}
    assert len(result) == len(found)
    return result


def test_every_order_equals_a_plain_model(spark):
    documents = [(i, t, lang) for i, (t, lang) in enumerate(zip(TEXTS * 2, itertools.cycle(["en", "de", None, "", "en"])))]
    documents += [documents[-1], (3, "short", "de"), (3, UNIQUE, "en")]
    labels = [(i, i % 2, None if i % 5 == 0 else i % 3 == 0) for i in range(0, 40, 1)] + [(7, 0, 1), (7, None, None)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    assert audited(spark, documents, labels) == model(documents, labels)


def test_no_documents(spark):
    assert audited(spark, [], []) == {}


@pytest.mark.parametrize("count", [1, 2, 4, 6])
def test_each_filter_takes_part_in_every_order(count):
    weights = filter_audit.lattice_edges(count)
    orders = sum(1 for _ in itertools.permutations(range(count)))
    assert all(sum(w for _, g, w in weights if g == f) == orders for f in range(count))
