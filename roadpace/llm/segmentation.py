"""SentencePiece encoding with sampled segmentations, and decoding.

All ways to cut a text into pieces form a lattice.  Weighing each piece gives every
segmentation a probability; giving each an independent Gumbel perturbation and taking the
k best draws k different segmentations without replacement.  A best-first search finds them
without listing the rest: the largest perturbed value in a set of segmentations depends
only on the set's total weight, so sets are kept whole until theirs is the largest left.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpace.llm.arrow_runs import in_small_batches, slices
from roadpace.llm.shingles import mixed

MODEL, SAMPLES = "piece_bpe_32k.model", 2
#: Edges of the words that a worker remembers, in ten bytes each.
MOST_EDGES = 8 << 20
SPACE, END = "\N{LOWER ONE EIGHTH BLOCK}", "\0"
ENCODED = "doc_id long, sample int, ids array<int>, log_probability double, inclusion double"


class Pieces:
    """A model's pieces with their weights, found by hash.

    A piece weighs one over its rank: merges are ranked by how often they occurred, and
    frequencies fall about that way.  A character without a piece of its own is spelled in bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        size = self.missing = model.get_piece_size()
        self.bytes = np.zeros(256, np.int32)
        pieces = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or SPACE in piece.lstrip(SPACE)):
                pieces.append((piece, i))
        # In UTF-8 an ASCII character is one byte, so its byte can serve as its piece.
        known = {piece for piece, _ in pieces}
        spelled = [(chr(b), int(self.bytes[b])) for b in range(1, 128) if chr(b) not in known]
        self.lengths = np.ones(size + 1, np.int64)
        for piece, i in pieces:
            self.lengths[i] = len(piece)
        self.longest = int(self.lengths.max())
        hashed = [(self.hashes_of(piece), i) for piece, i in pieces + spelled]
        hashes, ids = zip(*sorted((h[-1], i) for h, i in hashed))
        self.hashes, self.ids = np.array(hashes, np.uint64), np.array(ids)
        # Where hashes with the same first 20 bits begin, and how many there are at most.
        bits = (self.hashes >> np.uint64(44)).astype(np.int64)
        self.marked = np.zeros(1 << 20, bool)
        self.marked[bits] = True
        self.begins = np.searchsorted(bits, np.arange(1 << 20)).astype(np.uint16 if size < 1 << 16 else np.uint32)
        self.alike = int(np.bincount(bits).max())
        # Beginnings of longer pieces, by the same bits: behind any other text no piece needs to be looked for.
        self.goes_on = np.zeros(1 << 20, bool)
        self.goes_on[[start >> 44 for h, _ in hashed for start in h[:-1]]] = True
        self.weights = np.append(1.0 / (np.arange(size) + 1.0), 1.0 / size**2)
        self.weights[self.bytes] = 1.0 / size**2

    @staticmethod
    def hashes_of(piece: str) -> list[int]:
        """What :meth:`step` gives after each character of a piece."""
        h, out = 0, []
        for c in piece:
            h = (h + ord(c) + 1) * 0x9E3779B97F4A7C15 % 2**64
            h ^= h >> 29
            out.append(h)
        return out

    @staticmethod
    def step(h: np.ndarray, codes: np.ndarray) -> np.ndarray:
        h = (h + codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or ``missing``."""
        out = np.full(len(hashes), self.missing)
        maybe = np.flatnonzero(self.marked[hashes >> np.uint64(44)])
        wanted = hashes[maybe]
        place = self.begins[wanted >> np.uint64(44)].astype(np.int64)
        for _ in range(self.alike):
            found = self.hashes[place] == wanted
            out[maybe[found]] = self.ids[place[found]]
            others = np.flatnonzero(~found)
            maybe, wanted, place = maybe[others], wanted[others], np.minimum(place[others] + 1, len(self.hashes) - 1)
        return out


class Lattice:
    """The lattices of all words met so far, up to a number of edges, end to end.

    ``first`` has the first edge of each place in a word; the place behind a word has none.  The edges of a
    place are ordered by falling probability, ``upto`` being their running sum, and ``piece`` tells
    which piece an edge stands for.
    """

    def __init__(self, pieces: Pieces, most_edges: int = MOST_EDGES):
        self.pieces, self.begins, self.most_edges = pieces, {}, most_edges
        self.upto, self.piece = np.empty(most_edges, np.float32), np.empty(most_edges, np.uint16 if pieces.missing < 1 << 16 else np.uint32)
        self.first = np.empty(most_edges, np.int32)
        self._clear()

    def _clear(self) -> None:
        self.begins.clear()
        self.upto[0], self.places, self.edges, self.first[0] = 1.0, 0, 1, 1

    def add(self, words: list[str]) -> None:
        """Takes in different words; all others may be forgotten to make room."""
        new = [w for w in words if w not in self.begins]
        room = lambda new: sum(map(len, new)) * 8 < self.most_edges - max(self.edges, self.places)
        if not room(new):
            self._clear()
            new = words
            if not room(new):
                self.__init__(self.pieces, 10 * sum(map(len, new)))
        for i in range(0, len(new), 5_000):
            self._build(new[i : i + 5_000])

    def _build(self, words: list[str]) -> None:
        codes = np.frombuffer(END.join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(codes == 0)
        begins = np.concatenate([[0], ends[:-1] + 1])
        left = np.repeat(ends, ends - begins + 1) - np.arange(len(codes))
        at, h = np.flatnonzero(codes), np.zeros(len(codes) - len(ends), np.uint64)
        places, pieces = [], []
        for k in range(self.pieces.longest):
            if k:
                inside = (left[at] > k) & self.pieces.goes_on[h >> np.uint64(44)]
                at, h = at[inside], h[inside]
            h = Pieces.step(h, codes[at + k])
            found = self.pieces.find(h)
            some = slice(None) if k == 0 else np.flatnonzero(found != self.pieces.missing)
            places.append(at[some])
            pieces.append(found[some])
        place, piece = np.concatenate(places), np.concatenate(pieces)
        length, weight = self.pieces.lengths[piece], self.pieces.weights[piece]

        # The weight of all ways from a place to its word's end, from the end backwards; edges of one kind never share a place.
        # Logarithms keep the weight of a long word within double precision.
        total, weight = np.where(codes == 0, 0.0, -np.inf), np.log(weight)
        kind = left[place] * (self.pieces.longest + 1) + length
        order = np.argsort(kind.astype(np.uint16) if kind.max() < 1 << 16 else kind, kind="stable")
        bounds = np.flatnonzero(np.diff(kind[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = order[a:b]
            weight[own] += total[place[own] + length[own]]
            total[place[own]] = np.logaddexp(total[place[own]], weight[own])
        share = np.exp(weight - total[place])

        order = np.argsort(place + (1.0 - share) / 2)
        place, share = place[order], share[order]
        last = np.diff(place, append=-1) != 0
        upto = np.cumsum(share) - (np.cumsum(last) - last)
        upto[last] = 1.0
        n = len(place)
        self.upto[self.edges : self.edges + n], self.piece[self.edges : self.edges + n] = np.clip(upto, 0, 1), piece[order]
        self.first[self.places : self.places + len(codes) + 1] = self.edges + np.searchsorted(place, np.arange(len(codes) + 1))
        self.begins.update(zip(words, (begins + self.places).tolist()))
        self.places, self.edges = self.places + len(codes), self.edges + n

    def share(self, edges: np.ndarray) -> np.ndarray:
        """The probability of each edge at its place; the edge before a place's first one is another's last, up to 1."""
        before = self.upto[edges - 1].astype(np.float64)
        return self.upto[edges] - np.where(before == 1.0, 0.0, before)

    def place(self, edge: int) -> int:
        return int(np.searchsorted(self.first[: self.places + 1], np.int32(edge), side="right")) - 1

    def walk(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each place to its word's end: the edges taken, word after word, and each word's number of them."""
        counts, taken, step = np.zeros(len(at), np.int64), [], 0
        active = np.arange(len(at))
        while len(active):
            edge, u = self.first[at], uniform(seeds[active], step)
            late = np.flatnonzero(self.upto[edge] < u)
            while len(late):
                edge[late] += 1
                late = late[self.upto[edge[late]] < u[late]]
            taken.append((active, edge))
            counts[active] += 1
            at = at + self.pieces.lengths[self.piece[edge]]
            more = self.first[at] != self.first[at + 1]
            active, at, step = active[more], at[more], step + 1
        start = np.cumsum(counts) - counts
        edges = np.empty(counts.sum(), np.int64)
        for step, (active, edge) in enumerate(taken):
            edges[start[active] + step] = edge
        return edges, counts

    def spell(self, edges: np.ndarray) -> np.ndarray:
        return self.piece[edges].astype(np.int32)


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on nothing but the seeds and the step."""
    return ((mixed(seeds + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def gumbel_below(location: np.ndarray, top: float, u: np.ndarray) -> np.ndarray:
    """Gumbel values at the given locations, none above ``top``."""
    with np.errstate(divide="ignore", over="ignore"):
        return location - np.log(np.exp(location - top) - np.log(u))


def spelled(text: str) -> str:
    """A text in the model's spelling, with a mark before each run of spaces and each line break; no piece goes across one."""
    text = (SPACE + text).replace(END, "\N{REPLACEMENT CHARACTER}").replace(" ", SPACE).replace(SPACE, END + SPACE)
    # The first pass joins spaces by twos, the second one joins these.
    for _ in range(2):
        text = text.replace(SPACE + END + SPACE, SPACE + SPACE)
    return text.replace("\n", END + "\n")[1:]


class _Search:
    """One text's search: the segmentations drawn so far, and the sets that hold all others.

    The set at step t of a segmentation holds those that agree with it before t and take none of
    the edges ``barred`` there.  Sets that weigh less than rounding errors are left out.
    """

    LIGHTEST = -45.0

    def __init__(self, seed: np.ndarray):
        self.seed, self.paths, self.values, self.barred = seed, [], [], []

    def add(self, edges: np.ndarray, shares: np.ndarray, logs: np.ndarray, shared: int, value: float) -> None:
        """Takes in a segmentation with this perturbed value, new from step ``shared`` on."""
        after = np.cumsum(logs)
        n = int(np.searchsorted(-after, -self.LIGHTEST)) + 1
        before = (after - logs)[:n]
        with np.errstate(divide="ignore"):
            location = before + np.log(1.0 - shares[:n])
        values = gumbel_below(location, value, uniform(self.seed + np.arange(len(before), dtype=np.uint64), 1000 + len(self.paths)))
        values[:shared] = -np.inf
        self.paths.append((edges, before, float(after[-1])))
        self.values.append(values)
        self.barred.append({})

    def best(self) -> tuple[int, int, float]:
        tops = [int(v.argmax()) for v in self.values]
        path = max(range(len(tops)), key=lambda i: self.values[i][tops[i]])
        return path, tops[path], float(self.values[path][tops[path]])

    def deviate(self, lattice: Lattice, path: int, step: int, value: float) -> int:
        """Draws another edge at this step, and leaves the set without it."""
        edges, before, _ = self.paths[path]
        place = lattice.place(int(edges[step]))
        all_edges = np.arange(lattice.first[place], lattice.first[place + 1])
        shares = lattice.share(all_edges)
        barred = self.barred[path].setdefault(step, [int(edges[step])])
        shares[np.array(barred) - all_edges[0]] = 0.0
        u = uniform(self.seed + np.uint64(step), 2000 + len(self.paths))[0], uniform(self.seed + np.uint64(step), 3000 + len(self.paths))
        chosen = int(np.searchsorted(np.cumsum(shares), u[0] * shares.sum()))
        barred.append(int(all_edges[chosen]))
        shares[chosen] = 0.0
        with np.errstate(divide="ignore"):
            self.values[path][step] = gumbel_below(before[step] + np.log(shares.sum(keepdims=True)), value, u[1])[0]
        return int(all_edges[chosen])


def sample(lattice: Lattice, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """Up to ``k`` different segmentations of each text: its number, the sample's, ids, log probability and inclusion probability."""
    marked = [spelled(t) if t else None for t in texts]
    cut = pc.split_pattern(pa.array(marked, pa.large_string()), END)
    words = cut.flatten().dictionary_encode()
    different, which = words.dictionary.to_pylist(), words.indices.to_numpy()
    lattice.add(different)
    begins = np.fromiter(map(lattice.begins.__getitem__, different), np.int64, len(different))[which]
    characters = np.fromiter(map(len, different), np.int64, len(different))[which]
    sizes = pc.list_value_length(cut).fill_null(0).to_numpy()
    ends = np.cumsum(sizes)
    order = np.arange(len(begins)) - np.repeat(ends - sizes, sizes)
    searches = {int(i): _Search(mixed(seeds[i : i + 1])) for i in np.flatnonzero(sizes)}
    moves = [(i, None, 0, [], -np.log(-np.log(uniform(search.seed, 4000)[0]))) for i, search in searches.items()]
    starts, keys = begins, mixed(np.repeat(seeds, sizes) + order.astype(np.uint64))
    lengths = sizes[sizes > 0]
    for drawn in range(1, k + 1):
        if not moves:
            break
        edges, counts = lattice.walk(starts, keys)
        shares = lattice.share(edges)
        logs = np.log(shares)
        at = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(lengths)])]
        for (i, path, step, edge, value), a, b in zip(moves, at[:-1], at[1:]):
            if path is None:
                searches[i].add(edges[a:b], shares[a:b], logs[a:b], 0, value)
            else:
                head = np.append(searches[i].paths[path][0][:step], edge)
                own = lattice.share(head)
                searches[i].add(np.concatenate([head, edges[a:b]]), np.concatenate([own, shares[a:b]]), np.concatenate([np.log(own), logs[a:b]]), step + 1, value)
        if drawn == k:
            break
        moves, rest, lengths = [], [], []
        for i, search in searches.items():
            path, step, value = search.best()
            if value == -np.inf:
                continue
            edge = search.deviate(lattice, path, step, value)
            head = np.append(search.paths[path][0][:step], edge)
            # Words up to this one are settled: each takes as many characters as its pieces have.
            done = int(lattice.pieces.lengths[lattice.piece[head]].sum())
            own = slice(ends[i] - sizes[i], ends[i])
            behind = np.cumsum(characters[own])
            word = int(np.searchsorted(behind, done))
            left, more = behind[word] - done, begins[own][word + 1 :]
            rest.append(np.append(begins[own][word] + characters[own][word] - left, more) if left else more)
            lengths.append(len(rest[-1]))
            moves.append((i, path, step, edge, value))
        if moves:
            starts = np.concatenate(rest)
            firsts = np.cumsum(lengths) - lengths
            keys = np.repeat(np.concatenate([searches[m[0]].seed for m in moves]) + np.uint64(drawn << 40), lengths)
            keys = mixed(keys + (np.arange(len(starts)) - np.repeat(firsts, lengths)).astype(np.uint64))

    for i, search in searches.items():
        threshold = search.best()[2]
        for s, (edges, _, log_p) in enumerate(search.paths):
            with np.errstate(over="ignore"):
                inclusion = -np.expm1(-np.exp(log_p - threshold))
            ids = lattice.spell(edges)
            if (ids == lattice.pieces.missing).any():
                ids = in_bytes(lattice.pieces, ids, marked[i].replace(END, ""))
            yield i, s, ids, log_p, float(inclusion)


def in_bytes(pieces: Pieces, ids: np.ndarray, text: str) -> np.ndarray:
    """``ids`` with the characters that have no piece spelled in bytes."""
    missing = np.flatnonzero(ids == pieces.missing)
    at = (np.cumsum(pieces.lengths[ids]) - 1)[missing]
    spelled = [pieces.bytes[list(text[c].encode("utf-8", "replace"))] for c in at.tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[missing] = [len(x) for x in spelled]
    out = np.repeat(ids, sizes)
    out[out == pieces.missing] = np.concatenate(spelled)
    return out


@functools.cache
def spellings(model: str) -> pa.Array:
    """The bytes that each of the model's pieces stands for."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)

    def spelling(i: int) -> bytes:
        if pieces.is_byte(i):
            return bytes([int(pieces.id_to_piece(i)[1:-1], 16)])
        return b"" if pieces.is_control(i) else pieces.decode([i]).encode() if pieces.is_unknown(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array([spelling(i) for i in range(pieces.get_piece_size())], pa.binary())


@functools.cache
def shared_lattice(model: str, most_edges: int = MOST_EDGES) -> Lattice:
    """One lattice for all tasks of a worker process, with the words that earlier tasks met."""
    return Lattice(Pieces(model), most_edges)


def spelled_texts(ids: pa.Array, model: str) -> pa.Array:
    """The text that each list of ids stands for; null for null."""
    # The pieces of all rows, end to end: a row's text runs from its first piece to its last.
    flat, begins = ids.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())])
    pieces = spellings(model).take(flat)
    ends = np.frombuffer(pieces.buffers()[1], np.int32)[: len(pieces) + 1] if len(pieces) else np.zeros(1, np.int32)
    spelled = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[begins].astype(np.int32)), pieces.buffers()[2]])
    try:
        texts = spelled.cast(pa.string())
    except pa.ArrowInvalid:  # bytes that make no character
        texts = pa.array([x.as_py().decode("utf-8", "replace") for x in spelled], pa.string())
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)


def encode(documents: DataFrame, model: str, k: int = SAMPLES, seed: int = 0, decoded: bool = False, most_edges: int = MOST_EDGES) -> DataFrame:
    """``k`` different segmentations of every text of ``documents`` (``doc_id``, ``text``), or all if there are fewer.

    Returns ``doc_id``, ``sample`` from 0 on, ``ids``, the segmentation's ``log_probability``, and ``inclusion``:
    its probability to be among the k drawn, given the threshold that the first one left out
    set.  Draws depend on ``seed``, ``doc_id`` and the text alone.  A null or empty text has one sample
    without ids.  If ``decoded``, the ``text`` that the ids spell follows, as :func:`decode` gives it, without handing them to Python again.
    Fewer than ``most_edges`` take less memory and more time.
    """
    key: Column = F.xxhash64(F.lit(seed), F.col("doc_id"))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared_lattice(model, most_edges)
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                doc_ids, texts = part.column(0), [t or "" for t in part.column(1).to_pylist()]
                found = list(sample(lattice, texts, part.column(2).to_numpy().view(np.uint64), k))
                found += [(i, 0, np.zeros(0, np.int32), 0.0, 1.0) for i, t in enumerate(texts) if not t]
                rows, numbers, ids, logs, inclusion = zip(*found)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                columns = {"doc_id": doc_ids.take(pa.array(rows)), "sample": pa.array(numbers, pa.int32()), "ids": ids, "log_probability": pa.array(logs), "inclusion": pa.array(inclusion)}
                yield pa.RecordBatch.from_pydict(columns | ({"text": spelled_texts(ids, model)} if decoded else {}))

    return in_small_batches(documents.select(F.col("doc_id").cast("long"), "text", key.alias("key"))).mapInArrow(segment, ENCODED + (", text string" if decoded else ""))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell; a column of that name is replaced, null ids give null."""
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return spelled_texts(ids, model)

    return encoded.withColumn("text", text("ids"))


def sampled_segmentations(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Two different segmentations of every document, with their probabilities and the text that each decodes to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return encode(spark.read.parquet(f"{base}/documents.parquet"), model, decoded=True)
