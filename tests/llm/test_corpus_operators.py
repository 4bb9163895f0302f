"""Operators on pages, vectors, sources and tokens.  All rows are made up for the tests."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpace.llm import embeddings, mixing, segmentation, token_store, url_filter, warc
from roadpace.llm.words import words

TEXTS = [None, "", "a", "two words", " leading, and  double  spaces\n\n", "tab\there\r\nand é一\U0001f600", "no break  wide", "x" * 3000, "the same text", "the same text", "<|endoftext|> as text"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i - 2, t) for i, t in enumerate(TEXTS)] + [(None, "no id")], "doc_id long, text string")


def test_url_rules(spark):
    urls = {
        "http://a.com/x": ("com/", "allow"), "https://EXAMPLE.com/en/1?q": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"), "http://x.net/es/1#t": ("net/es/", "block"), "http://x.net/english": (None, "allow"), "http://x.com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    got = url_filter.filter_urls(pages, spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(urls) and all((r.rule, r.verdict) == urls[r.url] for r in got)


def test_archives_return_what_went_in(spark, tmp_path):
    pages = [(5, "http://a/\r\nb", "same"), (3, None, "same"), (9, "u", None), (8, "u", ""), (7, "u", "WARC/1.1\r\n\r\nin\r\n\r\na page é"), (5, "again", "same")]
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, uri string, payload string")), str(tmp_path / "w"))
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in warc.read_archives(spark, str(tmp_path / "w")).collect())
    odd = pages[4][2]
    assert got == [(3, "response", None, 4, "same"), (5, "revisit", 3, 4, None), (5, "revisit", 3, 4, None), (7, "response", None, len(odd.encode()), odd), (8, "response", None, 0, ""), (9, "revisit", 8, 0, None)]


def test_token_files(spark, documents, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/{token_store.TOKENIZER}"
    token_store.write_tokens(documents, str(tmp_path / "t"), path, file_ids=500)
    plain, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_store.summarize_tokens(spark, str(tmp_path / "t")).collect()}
    for doc_id, text in [(None, "no id"), *((i - 2, t) for i, t in enumerate(TEXTS))]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    assert token_store.read_tokens(spark, str(tmp_path / "t")).filter(F.element_at("ids", -1) == 0).count() == len(TEXTS) + 1


def test_segmentations_do_not_depend_on_how_many_words_are_remembered(spark, documents, tokenizers):
    model = f"{tokenizers}/{segmentation.MODEL}"
    rows = lambda **limit: sorted((str(r.doc_id), r.sample, r.ids, r.log_probability) for r in segmentation.encode(documents, model, **limit).collect())
    assert rows(most_edges=64) == rows()


def test_words_are_encoded_once_whatever_mark_follows(tokenizers, monkeypatch):
    encoder = token_store.Encoder(f"{tokenizers}/{token_store.TOKENIZER}")
    plain = lambda text: np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, encoder.dtype).tobytes()
    texts = ["We see, they see. All see", "see.. é, 1. a.b. it's."]
    assert encoder(texts[:1]) == [plain(texts[0])]
    assert sum("see" in word for word in encoder.known.to_pylist()) == 1
    # Only words met again stay when there are too many.
    monkeypatch.setattr(token_store, "REMEMBERED", 6)
    for text in [texts[0], texts[1], texts[0]]:
        assert encoder([text]) == [plain(text)]
    assert len(encoder.known) <= 6


def test_elias_fano_selects_every_number():
    for values in ([0], [0, 0, 0], [5, 5, 9, 1000, 10**12], np.cumsum(np.arange(3000) % 97)):
        coded, _ = token_store.EliasFano.read(memoryview(token_store.EliasFano.of(np.array(values)).to_bytes()), 0)
        assert coded.all().tolist() == list(values) == [coded.select(i) for i in range(len(values))]


def test_segmentations_differ_and_decode(documents, tokenizers):
    model = f"{tokenizers}/{segmentation.MODEL}"
    rows = segmentation.decode(segmentation.encode(documents, model, k=3), model).collect()
    texts = {i - 2: t for i, t in enumerate(TEXTS)} | {None: "no id"}
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, *r.ids) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(texts) and all(0 < r.inclusion <= 1 for r in rows)


def test_every_document_decodes_to_its_text(spark, data_dir, tokenizers):
    base = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = segmentation.sampled_segmentations(spark, base, f"{tokenizers}/{segmentation.MODEL}").collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.text == texts[r.doc_id] for r in rows)


def test_all_pieces_of_a_text_are_in_reach(tokenizers):
    pieces = segmentation.Pieces(f"{tokenizers}/{segmentation.MODEL}")

    def weight(text):
        """The weight of all segmentations, piece by piece from the end."""
        total = [0.0] * len(text) + [1.0]
        for i in reversed(range(len(text))):
            for j in range(i + 1, min(len(text), i + pieces.longest) + 1):
                piece = pieces.model.piece_to_id(text[i:j])
                if piece != pieces.model.unk_id():
                    total[i] += pieces.weights[piece] * total[j]
        return total[0]

    for text in ("if x:" + " " * 8 + "return", "withoutanyspace" * 5):
        lattice = segmentation.Lattice(pieces)
        for _, _, ids, log_p, _ in segmentation.sample(lattice, [text] * 50, np.arange(50, dtype=np.uint64), 2):
            assert math.isclose(log_p, np.log(pieces.weights[ids]).sum() - math.log(weight(segmentation.SPACE + text.replace(" ", segmentation.SPACE))), abs_tol=0.01)


def test_first_segmentations_follow_their_probabilities(tokenizers):
    lattice, n = segmentation.Lattice(segmentation.Pieces(f"{tokenizers}/{segmentation.MODEL}")), 20_000
    found = [(s, log_p, inclusion) for _, s, _, log_p, inclusion in segmentation.sample(lattice, ["upon"] * n, np.arange(n, dtype=np.uint64) * np.uint64(12345), 2)]
    for log_p in {x[1] for x in found}:
        p = math.exp(log_p)
        assert abs(sum(s == 0 and x == log_p for s, x, _ in found) / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-4


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 100)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.25])).tolist(), i % 2) for i in range(600)]
    rows += [(600, None, 1), (601, [], 1), (602, [0.0] * 16, 1), (603, [float("nan")] * 16, 1), (604, rows[0][1], None), (605, [1.0, None], 0), (606, [2.0, 0.0], 0), (607, [1.0, 0.0], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    found = total = 0
    for i, a, x in rows[:600]:
        links = sum(1 for j, b, y in rows[:600] if i != j and x == y and np.dot(a, b) >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b))
        assert got[i].n_links <= links
        found, total = found + got[i].n_links, total + links
    assert total > 1000 and found == total
    assert [got[i].n_links for i in range(600, 608)] == [0] * 6 + [1, 1] and got[607].component_id == 606


def test_cells_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(8)
    for inner in (2, 4, 8):
        vectors = rng.normal(size=(1500, inner)) @ np.linalg.qr(rng.normal(size=(64, inner)))[0].T
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centres = embeddings.k_means(vectors, 8)
        row, cell, home = embeddings.cells(vectors, centres, 0.93)
        visited = np.zeros((len(vectors), len(centres)), bool)
        visited[row, cell] = True
        at_home = np.zeros(len(vectors), int)
        at_home[row[home]] = cell[home]
        a, b = np.nonzero(vectors @ vectors.T >= 0.93)
        assert visited[a, at_home[b]].all()

    monkeypatch.setattr(embeddings, "CELL_VECTORS", 50)
    learned = []
    learn = embeddings.learn_centres
    monkeypatch.setattr(embeddings, "learn_centres", lambda *given: learned.append(learn(*given)) or learned[-1])
    angles = rng.uniform(0, 2 * np.pi, 600)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1) @ np.linalg.qr(rng.normal(size=(64, 2)))[0].T
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(rows).collect()}
    assert learned[0] and [got[i] for i in range(600)] == ((vectors @ vectors.T >= 0.93).sum(axis=1) - 1).tolist()


def test_mixture_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, " ".join(["w"] * (i % 50)), [None, "a", "b", "c"][i % 4 if i % 7 else 3]) for i in range(900)] + [(900, None, "d"), (901, "one", "e")], "doc_id long, text string, source string")
    sizes = mixing.sized(docs)
    parts, sources = mixing.mix(sizes, mixing.cyclic_weights(docs))
    taken = {r.source: r.n for r in parts.join(sizes, ["doc_id", "copy"]).groupBy("source").agg(F.sum("n_words").alias("n")).collect()}
    rows = sources.collect()
    assert math.isclose(sum(r.target for r in rows), sum(r.source_size for r in rows))
    assert all(abs(taken.get(r.source, 0) - r.target) <= 1 and r.target <= 3 * r.source_size for r in rows)
    free = [r.target / r.weight for r in rows if r.target < 3 * r.source_size]
    assert max(free) - min(free) < 1e-6 and all(r.target / r.weight <= free[0] + 1e-6 for r in rows)
    n = mixing.mix_texts(docs).select(F.sum(F.size(words(F.col("text"))))).first()[0]
    assert n == sum(taken.values())


def test_permutation(spark):
    for n in (1, 2, 7, 1000):
        got = [r.p for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("p")).collect()]
        assert sorted(got) == list(range(n)) and (n < 1000 or got != sorted(got))


def test_decoding_any_ids(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = f"{tokenizers}/{segmentation.MODEL}"
    pieces = SentencePieceProcessor(model_file=model)
    rows = [(1, None, "x"), (2, [], "x"), (3, pieces.encode("a  b é"), "x"), (4, pieces.encode("\U0001F600 smile"), "x"), (5, [int(pieces.piece_to_id("<0xC3>"))], "x")]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>, text string")
    assert {r.doc_id: r.text for r in segmentation.decode(encoded, model).collect()} == {1: None, 2: "", 3: "a  b é", 4: "\U0001F600 smile", 5: "\N{REPLACEMENT CHARACTER}"}


def test_captures_may_already_tell_what_they_refer_to(spark):
    captures = spark.createDataFrame([(1, "a", 9, "x"), (2, "a", None, None)], "page_id long, payload string, refers_to long, record_type string")
    found = warc.resolve_revisits(captures).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in found} == {1: ("response", None), 2: ("revisit", 1)}


def test_each_archived_record_is_a_gzip_member_of_its_own(spark, tmp_path):
    import base64
    import gzip
    import hashlib

    # Made-up pages: one is so long that its member doesn't end with a zero byte.
    texts = {1: "a" * (17 << 20), 2: "", 3: "x\r\n\r\ny\0", 4: "x\r\n\r\ny\0", 5: None}
    pages = spark.createDataFrame([(i, "http://a.example/", t) for i, t in texts.items()], "page_id long, uri string, payload string").coalesce(1)
    path = tmp_path / "members"
    warc.write_archives(warc.resolve_revisits(pages), str(path))
    records = [r for f in sorted(path.glob("part-*")) for r in warc.unpacked(f.read_bytes()) if r]
    assert len(records) == 5 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    assert b"".join(gzip.decompress(f.read_bytes()) for f in sorted(path.glob("part-*"))) == b"".join(records)
    for r in warc.read_archives(spark, str(path)).collect():
        text = (texts[r.page_id] or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode() and r.payload_bytes == len(text)
        assert (r.record_type, r.refers_to) == {4: ("revisit", 3), 5: ("revisit", 2)}.get(r.page_id, ("response", None))


def test_archives_of_no_pages(spark, tmp_path):
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame([], "page_id long, uri string, payload string")), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
