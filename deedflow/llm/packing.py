"""Packing by power-of-two decomposition.

Every document is tokenized whole and cut into pieces whose lengths are powers
of two: as many of the longest length as fit, then the binary digits of the
rest.  Each piece is a training sequence of its own, so no sequence crosses
documents and none needs padding; batches are made of sequences of one length.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Splits text into the units that byte pairs are merged in; it belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
MAX_LENGTH = 2048
END_OF_DOCUMENT = 1
AT_ONCE = 200  # documents whose pieces leave a task in one batch
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose ranked tokens the file lists, one per line in base 64; the next id ends a text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenize(text: str | None, path: str) -> list[int]:
    """Ids of the whole text; null is empty.  As in the tokenizer's own format, ``<|endoftext|>`` in a text is one id."""
    return encoding(path).encode(text or "", allowed_special="all")


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``; none is above ``longest``, itself a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Sequences of one piece each: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds unsigned 32-bit little-endian token ids, each id of a document
    in exactly one piece, with ``end_id`` closing the document; ``start`` counts
    the document's ids before the piece.  A null or empty text gives one piece
    with the closing id.  Repeated rows are packed each time they occur.
    ``tokenizer_dir`` is a folder that every executor can read; it defaults to
    the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pieces(batches):
        for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, b.num_rows, AT_ONCE)):
            rows = []
            for doc, whole in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*tokenize(whole.as_py(), path), end_id], "<u4")
                start = 0
                for length in piece_lengths(len(ids), max_length):
                    rows.append((doc, start, length, ids[start : start + length].tobytes(), len(ids)))
                    start += length
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(pieces, PIECES).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new folder with one subfolder per length, to draw batches of equal lengths from."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)
