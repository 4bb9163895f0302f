"""Personal data against plain regular expressions, and found by context.  All people, numbers and addresses are made up for the tests."""

import hashlib
import random
import re

from roadpace.llm import personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (2 * int(d) if int(d) < 5 else 2 * int(d) - 9)
    return total % 10 == 0


def model(text):
    spans = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))) or (kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))) or (kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            spans.append((m.start(), order, m.end()))
    return sorted(spans)


def test_known_forms_equal_plain_expressions():
    draw = random.Random(3)
    texts = ["", "a@b", "a@b.c_x@d.e@f.g", "a@b.c%d@e.f", "1.2.3.4.5.6.7.8", "256.1.1.1 007.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (377) 555-0271.", "+12", "é ٣٣ +4917012345678", "0" * 5000, "x" * 20000 + "@"]
    texts += ["".join(draw.choices("a1@.+- ()%é23", [3, 8, 1, 4, 1, 2, 2, 1, 1, 1, 1, 8, 8], k=60)) for _ in range(3000)]
    texts += ["".join(draw.choices("0123456789 -", k=40)) for _ in range(500)]
    for text in texts:
        assert personal_data.known_forms(text) == model(text), text


def test_very_long_texts_take_one_pass():
    for text in ("a1" * 1_000_000, "9" * 1_000_000, "1." * 1_000_000, "+1 " * 500_000, "x" * 3_000_000 + " 1"):
        known = personal_data.known_forms(text)
        assert known == [] or text.startswith("1.")
        list(personal_data.other_numbers(text, known))


def found(spark, texts):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row int")
    return {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in personal_data.find(rows).collect()}


def test_contexts_tell_of_identifiers_with_other_forms(spark):
    texts = [f"Please call me at +1 (377) 555-02{i} after noon" for i in range(10, 25)] + [f"Of the {i + 1000} boats none came back" for i in range(12)]
    unseen = "You can call me at 377/5550199, after all of the 12345 boats"
    alike = "Staff call desk number 377/5550200 and of the +1 (377) 555-0301 boats"
    result = found(spark, [*texts, unseen, unseen, alike, None, ""])
    start = unseen.index("377")
    assert result[27] == result[28] == ([], [(start, personal_data.KINDS.index("phone"), start + 11)])
    assert result[29][0] == result[29][1] == model(alike)
    assert result[30] == result[31] == ([], [])
    assert all(result[i] == (model(t), model(t)) for i, t in enumerate(texts))


def test_found_identifiers_teach_further_contexts(spark):
    known = [f"call me at +1 (377) 555-02{i} tonight" for i in range(10, 30)]
    first = [f"call me at 377/55504{i} tonight" for i in range(10, 14)]
    second = [f"mobile phone 377/55504{i} works" for i in range(10, 14)] + ["mobile phone 377/5550999 works"] + [f"mobile phone +1 (377) 555-03{i} works" for i in range(10, 16)]
    result = found(spark, known + first + second)
    assert len(result[28][1]) == 1 and not result[28][0]
    # Without the first sentences, nothing tells that most numbers after "mobile phone" are phone numbers.
    assert all(base == spans for base, spans in found(spark, known + second).values())


def test_no_documents(spark):
    assert found(spark, []) == {}


def test_summary_of_a_table(spark, tmp_path):
    text = "mail a.b@example.com or 10.0.0.1, card 4111 1111 1111 1111"
    spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(personal_data.document_personal_data(spark, str(tmp_path)).collect())
    names = list(BASE)
    spans = ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in model(text))
    assert [tuple(r) for r in rows] == [(1, 1, 1, 1, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)] * 2 + [(2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")]
