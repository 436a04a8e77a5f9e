"""Benchmark passages in a corpus, found by latent semantic retrieval.

Documents are read as passages of words, weighted by TF-IDF over the words that
the benchmark uses.  A randomised singular value decomposition gives the latent
space in which passages and benchmark items are compared by cosine.  Candidates
are then held against the item itself: the longest common subsequence must cover
most of it, and the words that carry its answer (the rarest ones) must occur, so
reworded and reordered copies are found and mere likeness of topic is not.

A first pass writes each document as numbers of benchmark words, a small table
that the counts, the decomposition and the search read instead of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import materialize

STEP = 16  # words between the starts of neighbouring passages
SPANS = (2, 3, 5)  # lengths of passages, in steps; an item is searched in the shortest that always hold it
PART = STEP * (SPANS[-1] - 1)  # words of an item that are searched at a time
DIMENSIONS = 128
SPARE = 10  # more dimensions during the decomposition, for accuracy
SLICE = 1000  # words whose part of a product travels as one row
LEAST_COSINE = 0.4
LEAST_HELD = 0.4  # of an item's own latent length, along it; text around a copy lowers the cosine, but hardly this
LEAST_OVERLAP = 0.65  # of an item's words, in order
LEAST_ANSWER = 0.6  # of an item's rarest words
LEAST_WORDS = 8  # that must agree, or all words of a shorter item
BATCH_WORDS = 100_000  # benchmark words that are searched for at a time
AT_ONCE = 500  # documents that are encoded at a time
IN_A_ROW = 50  # documents that are searched at a time
FITTED = 250  # passages that the decomposition multiplies at a time
COMPARED = 1000  # passages that are compared with all items at a time
ANSWER_WORDS = 3  # of an item's answer that are looked up at a time
NOT_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of the whole text without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(NOT_WORDS).split()


@dataclass
class Items:
    """Part of a benchmark: the word numbers of its items, cut into parts that fit a passage."""

    numbers: dict[bytes, int]
    parts: list[tuple[int, np.ndarray]]  # (item_id, word numbers)


def _batches(benchmark: DataFrame) -> Iterator[Items]:
    """Items in batches of bounded size, so that a benchmark of any length can be searched for."""
    items = Items({}, [])
    size = 0
    for row in benchmark.where("item_id IS NOT NULL").toLocalIterator():
        words = words_of(row["text"])
        for start in range(0, len(words), PART):
            part = words[start : start + PART] if start == 0 or len(words) - start >= LEAST_WORDS else []
            if part:
                items.parts.append((row["item_id"], np.array([items.numbers.setdefault(w, len(items.numbers) + 1) for w in part])))
                size += len(part)
            if size >= BATCH_WORDS:
                yield items
                items, size = Items({}, []), 0
    if items.parts:
        yield items


def _encode(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``words``: the number of every word, 0 for words that no item has."""

    def encode(batches):
        get = numbers.get
        for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
            coded = [np.array([get(w, 0) for w in words_of(t.as_py())], "<u4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(coded, pa.binary())], ["doc_id", "words"])

    return docs.mapInArrow(encode, "doc_id long, words binary")


def _by_passage(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """The passage and the number of every benchmark word of ``texts``, in order, and how many passages there are."""
    length = STEP * SPANS[-1]
    words = np.array([len(t) for t in texts])
    passages = -(-words // length)
    numbers = np.concatenate(texts).astype("int64")
    used = np.flatnonzero(numbers)
    text = np.repeat(np.arange(len(texts)), words)[used]
    place = used - (words.cumsum() - words)[text]
    return (passages.cumsum() - passages)[text] + place // length, numbers[used], int(passages.sum())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The word numbers of some documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield [np.frombuffer(words.as_py(), "<u4") for words in batch["words"].slice(start, AT_ONCE)]


def _passage_counts(coded: DataFrame, size: int) -> np.ndarray:
    """How many passages hold each word; at 0, the number of all passages."""

    def count(batches):
        total = np.zeros(size + 1, "int64")
        for texts in _texts(batches):
            passages, numbers, n = _by_passage(texts)
            total[0] += n
            total += np.bincount(np.unique(passages * (size + 1) + numbers) % (size + 1), minlength=size + 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": pa.array(found), "n": pa.array(total[found])})

    counts = np.zeros(size + 1)
    for row in coded.select("words").mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def word_weights(counts: np.ndarray) -> np.ndarray:
    """Inverse passage frequencies, well above zero even for words of every passage, so that a widespread item is found."""
    weights = (np.log((1 + counts[0]) / (1 + counts)) + 0.3).astype("float32")
    weights[0] = 0
    return weights


def _products(texts: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times ``basis``, where A has a row of unit length per passage and a column per word."""
    total = np.zeros_like(basis)
    passages, all_numbers, n = _by_passage(texts)
    bounds = np.searchsorted(passages, range(0, n + FITTED, FITTED))
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        rows, numbers = passages[start:end] - i * FITTED, all_numbers[start:end]
        column = np.zeros(len(weights), "int64")
        column[numbers] = 1
        present = np.flatnonzero(column)
        column[present] = np.arange(len(present))
        own = weights[numbers]
        norms = np.sqrt(np.bincount(rows, own * own, FITTED)).astype("float32")
        held = np.zeros(FITTED * len(present), "float32")
        np.add.at(held, rows * len(present) + column[numbers], own / np.maximum(norms, 1e-9)[rows])
        held = held.reshape(FITTED, len(present))
        total[present] += held.T @ (held @ basis[present])
    return total


def latent_space(coded: DataFrame, items: list[np.ndarray], weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Word vectors (a row per word) that span the strongest directions of all passages.

    Randomised decomposition in one pass: a random basis is multiplied by A'A,
    as a sum of what the tasks find in their passages, and the strongest
    directions follow from that product and the basis (Nyström's method).
    """
    size = min(dimensions, len(weights)) + SPARE
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((len(weights), size)))[0].astype("float32")

    def partial(batches):
        total = np.zeros_like(basis)
        for texts in _texts(batches):
            total += _products(texts, weights, basis)
        starts = range(0, len(total), SLICE)
        slices = [total[start : start + SLICE].tobytes() for start in starts]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(slices, pa.binary())], ["start", "product"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, product in zip(batch["start"].to_pylist(), batch["product"], strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(product.as_py(), "float32").astype("float64")
        columns = [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["start", "product"])

    schema = "start long, product binary"
    product = _products(items, weights, basis).astype("float64")
    for row in coded.select("words").mapInArrow(partial, schema).repartition("start").mapInArrow(add, schema).collect():
        part = np.frombuffer(row["product"]).reshape(-1, basis.shape[1])  # the rows together are one matrix of the basis' size
        product[row["start"] : row["start"] + len(part)] += part
    core = basis.T @ product
    strength, turn = np.linalg.eigh((core + core.T) / 2)
    strong = strength > 1e-6 * strength[-1]
    directions = np.linalg.svd(product @ (turn[:, strong] / np.sqrt(strength[strong])), full_matrices=False)[0]
    return directions[:, :dimensions].astype("float32")


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with a bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_bits = full
    for word in words:
        hit = open_bits & places.get(word, 0)
        open_bits = ((open_bits + hit) | (open_bits - hit)) & full
    return len(item) - open_bits.bit_count()


class Search:
    """Looks for the items of one batch in coded documents."""

    def __init__(self, items: Items, weights: np.ndarray, vectors: np.ndarray):
        self.weights = weights
        self.vectors = weights[:, None] * vectors
        self.parts = items.parts
        self.answers = []
        self.spans = np.array([next(s for s in SPANS if len(p) <= STEP * (s - 1)) for _, p in items.parts])
        mass, unit = [], []
        for _, part in items.parts:
            rare = np.unique(part)
            rare = rare[np.argsort(-weights[rare], kind="stable")]
            self.answers.append(rare[: max(1, len(rare) // 3)])
            answer = np.sort(weights[self.answers[-1]])
            mass.append(0.999 * answer[: int(np.ceil(LEAST_ANSWER * len(answer)))].sum())  # with room for rounding
            unit.append(self.vectors[part].sum(axis=0))
        self.mass = np.array(mass)
        self.answer_sizes = np.array([len(a) for a in self.answers])
        self.answer_words = np.zeros((len(self.answers), self.answer_sizes.max()), "int64")
        for row, answer in zip(self.answer_words, self.answers, strict=True):
            row[: len(answer)] = answer
        unit = np.array(unit)
        self.length = np.linalg.norm(unit, axis=1)
        self.unit = unit / np.maximum(self.length[:, None], 1e-9)

    def find(self, docs: list[np.ndarray]) -> list[tuple[int, int, int, int, float, float]]:
        """The best place of each item in each document: (document, item, start, end, cosine, overlap).

        Documents lie in a row with empty steps between them.  Word vectors are
        summed once per step, and passages of every length are sums of steps.
        """
        steps = np.array([-(-len(d) // STEP) + SPANS[-1] for d in docs])
        begins = np.concatenate([[0], steps.cumsum()])
        padded = np.zeros(begins[-1] * STEP, "int64")
        for begin, numbers in zip(begins * STEP, docs, strict=False):
            padded[begin : begin + len(numbers)] = numbers
        used = np.flatnonzero(padded)
        sums = np.zeros((begins[-1], self.vectors.shape[1]), "float32")
        step_of = used // STEP
        rank = np.arange(len(used)) - np.searchsorted(step_of, step_of)
        for i in range(STEP):  # the i-th known word of every step, so no step occurs twice in a turn
            turn = np.flatnonzero(rank == i)
            sums[step_of[turn]] += self.vectors[padded[used[turn]]]
        mass = np.concatenate([[0], self.weights[padded].reshape(-1, STEP).sum(axis=1, dtype="float64").cumsum()])
        in_gap = np.arange(begins[-1]) >= np.repeat(begins[1:] - SPANS[-1], steps)
        best: dict[tuple[int, int], tuple] = {}
        for span in SPANS:
            which = np.flatnonzero(self.spans == span)
            if not len(which):
                continue
            # A passage with less weight than an item's answer needs can't hold that item.
            weight = mass[span:] - mass[:-span]
            starts = np.flatnonzero((weight >= self.mass[which].min()) & ~in_gap[: len(weight)])
            for some in np.split(starts, range(COMPARED, len(starts), COMPARED)):
                passages = sum(sums[some + i] for i in range(span))
                norms = np.sqrt(np.einsum("ij,ij->i", passages, passages))
                likeness = passages @ self.unit[which].T
                bounds = np.minimum(LEAST_COSINE * norms[:, None], LEAST_HELD * self.length[which])
                at, near = np.nonzero(likeness >= np.maximum(bounds, 1e-9))
                heavy = weight[some[at]] >= self.mass[which[near]]
                at, near = at[heavy], near[heavy]
                words = padded[some[:, None] * STEP + np.arange(span * STEP)]
                answered = self._answered(words, at, which[near])
                at, near = at[answered], near[answered]
                owners = np.searchsorted(begins, some[at], side="right") - 1
                cosines = likeness[at, near] / norms[at]
                for row, part, doc, cosine in zip(at.tolist(), which[near].tolist(), owners.tolist(), cosines.tolist(), strict=True):
                    if found := self._verify(part, words[row].tolist(), int(some[row] - begins[doc]) * STEP, cosine):
                        key = (doc, found[0])
                        best[key] = max(best.get(key, found), found, key=lambda f: (f[4], f[3], -f[1]))
        return [(doc, *found) for (doc, _), found in best.items()]

    def _answered(self, words: np.ndarray, at: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Places in ``at`` whose row of ``words`` holds enough of the answer of the part beside it in ``parts``.

        The rarest words are looked up first, a few at a time, and a place is left once too many are missing.
        """
        column = np.zeros(len(self.weights), "int64")
        column[words] = 1
        column[0] = 0
        present = np.flatnonzero(column)
        column[present] = np.arange(1, len(present) + 1)
        holds = np.zeros((len(words), len(present) + 1), bool)
        holds[np.arange(len(words))[:, None], column[words]] = True
        holds[:, 0] = False  # words of no item, and of none of these passages
        places, begins = holds.ravel(), at * holds.shape[1]
        left, hits = np.arange(len(at)), np.zeros(len(at), "int8")
        for start in range(0, self.answer_words.shape[1], ANSWER_WORDS):
            begin, own = begins[left], parts[left]
            for answer_word in column[self.answer_words[:, start : start + ANSWER_WORDS]].T:
                hits += places.take(begin + answer_word.take(own))
            least = np.ceil(LEAST_ANSWER * self.answer_sizes) - np.maximum(self.answer_sizes - start - ANSWER_WORDS, 0)
            able = np.flatnonzero(hits >= least.astype("int8").take(own))
            left, hits = left[able], hits[able]
        return left

    def _verify(self, part: int, passage: list[int], start: int, cosine: float):
        item, words = self.parts[part]
        common = common_subsequence(words.tolist(), passage)
        if common < max(LEAST_OVERLAP * len(words), min(len(words), LEAST_WORDS)):
            return None
        return item, start, start + len(passage), cosine, common / len(words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: a row per pair, with its best place.

    ``start`` and ``end`` bound the passage in words, ``cosine`` is its latent
    likeness and ``overlap`` the part of the item's words that it holds in order.
    ``benchmark`` has ``item_id`` and ``text``.  Null and empty texts, on either
    side, match nothing, as do documents without an id; repeated rows count once.
    """
    schema = "doc_id long, item_id long, start long, end long, cosine double, overlap double"
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    narrow = narrow.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _batches(benchmark):
        coded = materialize(_encode(narrow, items.numbers), "coded")
        counts = _passage_counts(coded, len(items.numbers))
        weights = word_weights(counts)
        vectors = latent_space(coded, [p for _, p in items.parts], weights)
        found = found.union(_searched(coded, Search(items, weights, vectors), schema))
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("start", "end", "cosine", "overlap"), F.struct("overlap", "cosine", "start")).alias("best")
    ).select("doc_id", "item_id", "best.*")


def _searched(coded: DataFrame, search: Search, schema: str) -> DataFrame:
    names = re.findall(r"(\w+) \w+", schema)

    def searched(batches):
        for batch in (b.slice(i, IN_A_ROW) for b in batches for i in range(0, b.num_rows, IN_A_ROW)):
            ids = batch["doc_id"].to_pylist()
            rows = search.find([np.frombuffer(words.as_py(), "<u4") for words in batch["words"]])
            columns = list(zip(*[(ids[doc], *found) for doc, *found in rows], strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return coded.mapInArrow(searched, schema)
