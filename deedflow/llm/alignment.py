"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

Both id lists of a text are cut where tokens of both end at the same byte.  Each
tokenizer's cumulative ends go into a dictionary from end to index; the ends common
to both, sorted, slice the two lists into groups, and each slice is expanded into
the links between tokens that share bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.packing import VOCABULARY, encoding
from deedflow.session import materialize

PIECES = "piece_bpe_32k.model"
LINKS_PER_BLOCK = 500_000  # documents are counted in blocks of about this many links
AT_ONCE = 200  # documents tokenized together
LOW = (1 << 32) - 1  # a pair of ids is one number: the first tokenizer's id above 32 bits, the second's below

CODED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "links array<int>, pairs array<long>, uses array<long>"
)
WEIGHED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def piece_bytes(model: sentencepiece.SentencePieceProcessor, piece: int) -> bytes:
    """Bytes of a text that a piece stands for."""
    spelled = model.id_to_piece(piece)
    return bytes([int(spelled[3:5], 16)]) if model.is_byte(piece) else spelled.replace("▁", " ").encode()


class Aligner:
    """Encodes texts with both tokenizers and cuts the ids into groups."""

    def __init__(self, tokenizer_dir: str):
        self.first = encoding(os.path.join(tokenizer_dir, VOCABULARY))
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES))
        self.bytes_a = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        self.bytes_b = [piece_bytes(self.second, i) for i in range(self.second.vocab_size())]
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in spelled]) for spelled in (self.bytes_a, self.bytes_b))
        # Each id as it stands inside a group, and as the last of its list there: rows of bytes, filled up with zeros.
        marked = [(len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")]
        self.spelled = np.array([f"{i}{mark}" for n, marks in marked for i in range(n) for mark in marks], "S")[:, None].view("u1")

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both id lists of each text behind one space; none where they spell another text."""
        for text, b in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True):
            spaced = " " + (text or "")
            a = self.first.encode_ordinary(spaced) if text else []
            # The first vocabulary has every byte, so only the second can spell another text.
            same = b"".join(map(self.bytes_b.__getitem__, b)) == spaced.encode()
            yield (np.array(a, np.int64), np.array(b, np.int64)) if same else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per group, the index behind its last token in each list; and all links, as pairs of ids in one number."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        index_a = dict(zip(ends_a.tolist(), range(1, len(a) + 1), strict=True))
        # Ends ascend, so those common to both come out sorted.
        behind = np.fromiter(map(index_a.get, ends_b.tolist(), repeat(0)), np.int64, len(b))
        # Inside every group, each further end of either list begins the next link: of the tokens that are not over before it.
        over = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), np.int32)
        over[0, ends_a] = over[1, ends_b] = 1
        ends = np.flatnonzero(over[0] | over[1])
        at_a, at_b = (np.cumsum(over, axis=1) - over)[:, ends]
        return behind[behind > 0], np.flatnonzero(behind) + 1, a[at_a] << 32 | b[at_b]

    def spell(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> bytes:
        """Groups as ``a1,a2|b1;a3|b2``."""
        marks_a, marks_b = 2 * a, 2 * (b + len(self.bytes_a))
        marks_a[end_a - 1] += 1
        marks_b[end_b - 1] += 1
        # A token stands behind those before it in its own list and the other list's groups so far.
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + np.repeat(np.append(0, end_b[:-1]), np.diff(end_a, prepend=0))] = marks_a
        text[np.arange(len(b)) + np.repeat(end_a, np.diff(end_b, prepend=0))] = marks_b
        spelled = self.spelled[text].ravel()
        return spelled[spelled > 0][:-1].tobytes()


@lru_cache(maxsize=2)
def aligner(tokenizer_dir: str) -> Aligner:
    return Aligner(tokenizer_dir)


def _narrow(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's groups: ``doc_id, groups``, each group the ids ``a`` and ``b`` that spell the same bytes.

    A null or empty text, and one that either tokenizer does not spell exactly,
    has no groups.  Repeated rows each give a row; other columns are left out.
    ``tokenizer_dir`` is a folder that every executor can read; it defaults to
    the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))

    def align(batches):
        tool = aligner(folder)
        for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
            groups = []
            for a, b in tool.encode(batch["text"].to_pylist()):
                cuts = [(0, 0), *zip(*(ends.tolist() for ends in tool.align(a, b)[:2]), strict=True)]
                groups.append([{"a": a[i:k], "b": b[j:m]} for (i, j), (k, m) in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(groups, kind)], ["doc_id", "groups"])

    return _narrow(docs, doc_id, text).mapInArrow(align, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def _block(number: int, rows: list[tuple], links: list[np.ndarray]) -> pa.RecordBatch:
    """Coded documents of one block; its distinct pairs stand in the first row, and links are places among them."""
    offsets = np.cumsum([0, *map(len, links)])
    places, pairs = pd.factorize(np.concatenate(links))
    first = lambda values: pa.array([values, *[None] * (len(rows) - 1)], pa.list_(pa.int64()))
    doc_id, n_a, n_b, n_groups, digest = zip(*rows, strict=True)
    columns = {
        "block": pa.array([number] * len(rows), pa.int64()),
        "doc_id": pa.array(doc_id, pa.int64()),
        "n_a": pa.array(n_a, pa.int64()),
        "n_b": pa.array(n_b, pa.int64()),
        "n_groups": pa.array(n_groups, pa.int64()),
        "groups_sha256": pa.array(digest, pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(places.astype(np.int32))),
        "pairs": first(pairs),
        "uses": first(np.bincount(places, minlength=len(pairs))),
    }
    return pa.RecordBatch.from_pydict(columns)


def _weigh(docs: pa.Table, counted: pa.Table) -> pa.Table:
    """Sums up, for the documents of one block, the corpus-wide counts of their links."""
    place = counted["place"].to_numpy()
    total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    total[place], best[place] = counted["total"].to_numpy(), counted["best"].to_numpy()
    links = [np.asarray(doc.values) for doc in docs["links"]]
    columns = {name: docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}
    columns["n_links"] = pa.array([len(x) for x in links], pa.int64())
    columns["n_best"] = pa.array([int(best[x].sum()) for x in links], pa.int64())
    columns["count_sum"] = pa.array([int(total[x].sum()) for x in links], pa.int64())
    return pa.table(columns | {"groups_sha256": docs["groups_sha256"]})


def weigh_links(docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's alignment in figures, its links weighed by how often the corpus links the same two ids.

    Columns: ``doc_id``, tokens of both tokenizers (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``; ``n_best``, links that are the most frequent of their second id
    (ties included); ``count_sum``, the frequencies of all links added up; and
    ``groups_sha256``, the digest of the groups as ``a1,a2|b1;a3|b2``.  Documents
    without groups (see ``align_tokens``) have zeros and an empty digest.

    Documents are tokenized once and counted in blocks, so what is shuffled for
    the corpus-wide counts are the distinct pairs of each block, not every link,
    and no pair has more rows than there are blocks.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def code(batches):
        tool = aligner(folder)
        numbers = count(TaskContext.get().partitionId() << 32)
        rows, links, held = [], [], 0
        for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
            for doc, (a, b) in zip(batch["doc_id"].to_pylist(), tool.encode(batch["text"].to_pylist()), strict=True):
                end_a, end_b, linked = tool.align(a, b)
                digest = hashlib.sha256(tool.spell(a, b, end_a, end_b)).hexdigest() if len(a) else ""
                rows.append((doc, len(a), len(b), len(end_a), digest))
                links.append(linked)
                held += len(linked)
                if held >= LINKS_PER_BLOCK:
                    yield _block(next(numbers), rows, links)
                    rows, links, held = [], [], 0
        if rows:
            yield _block(next(numbers), rows, links)

    coded = materialize(_narrow(docs, doc_id, text).mapInArrow(code, CODED), "alignment")
    used = coded.where(F.col("pairs").isNotNull()).select(
        F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "of")
    )
    used = used.select("of_block", "place", F.col("of.pairs").alias("pair"), F.col("of.uses").alias("uses"))
    totals = used.groupBy("pair").agg(F.sum("uses").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(LOW)))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    ranked = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    counted = used.join(ranked, "pair").select("of_block", "place", "total", "best")
    by_block = coded.drop("pairs", "uses").groupBy("block").cogroup(counted.groupBy("of_block"))
    return by_block.applyInArrow(_weigh, WEIGHED)
