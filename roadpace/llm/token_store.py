"""Token ids in binary files, with document boundaries in Elias-Fano code.

A file holds the ids of many documents end to end.  Where each document ends is a
rising sequence, kept in about two bits and the logarithm of the mean length for
each document, from which :meth:`EliasFano.select` reads any single boundary.
Files are written and read by Spark's own text and binary file formats, so any
file system that Spark reaches will do.

Layout, little-endian: the 8 bytes ``TOKIDS1\\0``; the id width in bytes, the number of
documents without an id (they come first) and the smallest doc_id, 8 bytes each; the
sequence of the other doc_ids less the smallest; the sequence of document ends; the
ids; a line feed.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpace.session import reliable_checkpoint, run_folder

MAGIC = b"TOKIDS1\0"
TOKENIZER = "byte_bpe_50k.json"
#: Ids after which a file ends with the document at hand; distinct words whose ids a worker remembers; characters encoded at once.
FILE_IDS, REMEMBERED, AT_ONCE = 8 << 20, 400_000, 4 << 20


class EliasFano:
    """A rising sequence of whole numbers from 0 on: low bits packed, high bits as gaps in unary code."""

    SAMPLE = 512

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low, np.packbits(high, bitorder="little"), ones[:: cls.SAMPLE].astype(np.uint32))

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th number, read from the nearest sample on."""
        at = int(self.samples[i // self.SAMPLE])
        left, byte = i % self.SAMPLE, at >> 3
        window = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        window[: at & 7] = 0
        while (found := int(window.sum())) <= left:
            left, byte = left - found, byte + 64
            window = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        one = 8 * byte + int(np.flatnonzero(window)[left])
        return (one - i << self.low_bits) | int(self._low(np.array([i]))[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        i = np.arange(self.n)
        return ((ones - i).astype(np.uint64) << np.uint64(self.low_bits) | self._low(i)).astype(np.int64)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high), len(self.samples)], "<u8")
        return head.tobytes() + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        n, low_bits, low, high, samples = map(int, np.frombuffer(data, "<u8", 5, at))
        at += 40
        parts = np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low), np.frombuffer(data, "<u4", samples, at + low + high)
        return cls(n, low_bits, *parts), at + low + high + 4 * samples


def pack(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """One file's content, but for the line feed at its end; ``doc_ids`` rise, with any None first."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) // width for x in ids])
    head = MAGIC + np.array([width, len(doc_ids) - len(known), least], "<i8").tobytes()
    return b"".join([head, EliasFano.of(known - least).to_bytes(), EliasFano.of(ends).to_bytes(), *ids])


class TokenFile:
    """A file's documents: ``doc_ids``, and the ids of any one by its place."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        data = memoryview(content)
        width, unknown, least = map(int, np.frombuffer(data, "<i8", 3, 8))
        known, at = EliasFano.read(data, 32)
        self.ends, at = EliasFano.read(data, at)
        self.doc_ids = [None] * unknown + (known.all() + least).tolist()
        self.ids = np.frombuffer(data, f"<u{width}", (len(content) - 1 - at) // width, at)

    def __len__(self) -> int:
        return self.ends.n

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


#: White space that stays part of a word, and a mark for words without a space before them, which no text cut into words holds.
BREAKS, FIRST = "\t\n\x0b\x0c\r", "\x1c"


class Encoder:
    """Ids of whole texts, put together from the ids of their words.

    A byte-level tokenizer never joins characters across the start of a run of white
    space, nor a letter and a mark behind it, so the ids of a text are those of its words with the space before each,
    full stops and commas at their ends apart.
    Ids of words are remembered in Arrow arrays; when these are full, words that were met only once go.  Texts in which white space
    follows white space, or with white space beyond ASCII, are encoded whole.
    """

    UNEVEN = "[ \t-\r][ \t-\r]|[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|<[|]"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known, self.ids, self.met_again = pa.array([], pa.string()), pa.array([], pa.binary()), np.zeros(0, bool)

    def _encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text as bytes."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)])
        ids = np.fromiter(itertools.chain.from_iterable(found), self.dtype, int(ends[-1]))
        return pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer((ends * self.dtype.itemsize).astype(np.int32)), pa.py_buffer(ids)])

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each of these different words as bytes."""
        place = pc.index_in(words, value_set=self.known)
        new = words.filter(place.is_null())
        # A marked word has no space before it; a tab or line break begins a word of its own, without the space that other words have before them.
        spelled = [w[1:] if w.startswith(FIRST) else w if w[:1] in BREAKS and w else " " + w for w in new.to_pylist()]
        at = place.fill_null(-1).to_numpy()
        self.met_again[at[at >= 0]] = True
        at = np.where(at < 0, len(self.known) + np.cumsum(at < 0) - 1, at)
        self.known, self.ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.ids, self._encode(spelled)])
        self.met_again = np.append(self.met_again, np.zeros(len(new), bool))
        ids = self.ids.take(pa.array(at))
        if len(self.known) > REMEMBERED:
            stay = pa.array(self.met_again)
            self.known, self.ids = self.known.filter(stay), self.ids.filter(stay)
            self.met_again = np.zeros(len(self.known), bool)
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = np.flatnonzero(pc.match_substring_regex(pa.array(texts, pa.string()), self.UNEVEN)).tolist()
        out = dict(zip(whole, self._encode([texts[i] for i in whole]).to_pylist()))
        even = [i for i in range(len(texts)) if i not in out]
        marked = pc.replace_substring_regex(pa.array([FIRST + texts[i] for i in even], pa.string()), rf"([{BREAKS}])", r" \1")
        marked = pc.replace_substring_regex(marked, r"(\p{L})([.,]+)( |$)", rf"\1 {FIRST}\2\3")
        split = pc.split_pattern(marked, " ")
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        if len(ids):
            # The ids of all words lie end to end; a text's run from its first word to its last.
            places = np.frombuffer(ids.buffers()[1], np.int32)[split.offsets.to_numpy()].tolist()
            content = memoryview(ids.buffers()[2] or b"")
            out.update((i, bytes(content[begin:end])) for i, begin, end in zip(even, places, places[1:]))
        return [out[i] for i in range(len(texts))]


@functools.cache
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, with the words that earlier tasks met."""
    return Encoder(path)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, file_ids: int = FILE_IDS) -> None:
    """Writes the ids of every text of ``documents`` (``doc_id``, ``text``) into the new folder ``path``.

    Documents lie in rising order of ``doc_id``, within files and from file to file, null
    first; rows that share one lie in the order of their texts.  A null text has no ids.
    ``end_id`` follows each document.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        doc_ids, ids, held = [], [], 0
        file = lambda: pa.RecordBatch.from_pydict({"content": pa.array([pack(doc_ids, ids, width)], pa.binary())})
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            begin = 0
            while begin < len(texts):
                stop, size = begin, 0
                while stop < len(texts) and size < AT_ONCE:
                    size, stop = size + len(texts[stop]), stop + 1
                for doc_id, x in zip(batch.column(0)[begin:stop].to_pylist(), encoder(texts[begin:stop])):
                    doc_ids.append(doc_id)
                    ids.append(x + end)
                    held += len(x) // width + 1
                    if held >= file_ids:
                        yield file()
                        doc_ids, ids, held = [], [], 0
                begin = stop
        if ids:
            yield file()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, "content binary")
    files.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: ``file``, ``doc_id``, ``first`` (its place in the file's ids) and ``ids``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(content.as_py())
                ends = file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(file), 2000):
                    j = min(i + 2000, len(file))
                    ids = pa.ListArray.from_arrays(pa.array(np.append(starts[i:j], ends[j - 1]) - starts[i], pa.int32()), pa.array(file.ids[starts[i] : ends[j - 1]].astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array([name] * (j - i)), pa.array(file.doc_ids[i:j], pa.int64()), pa.array(starts[i:j]), ids], ["file", "doc_id", "first", "ids"])

    return _files(spark, path).mapInArrow(parse, "file string, doc_id long, first long, ids array<int>")


def summarize_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of every document of the files in ``path``.

    A running sum over one row per file gives each file's start.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(content.as_py())
                ends = file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(file)), pa.array(file.doc_ids, pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64())], ["file", "doc_id", "first", "n_tokens", "ids_crc32"])

    rows = reliable_checkpoint(_files(spark, path).mapInArrow(parse, "file string, doc_id long, first long, n_tokens long, ids_crc32 long"), "token-files")
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("int")
    order = Window.orderBy(number(r"/part-(\d+)"), number(r"-c(\d+)")).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Writes every document's token ids to files and lists where each lies, as read back from them."""
    path = run_folder(spark, "tokens") + "/ids"
    documents = spark.read.parquet(f"{base}/documents.parquet")
    write_tokens(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return summarize_tokens(spark, path)
