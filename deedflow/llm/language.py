"""Language identification by error-correcting output codes over character n-grams.

Every language has a codeword of bits.  One linear classifier per bit, fitted by
ridge regression on hashed n-gram frequencies, predicts that bit of a text.
Decoding picks the codeword with the smallest loss, in which a confident bit
weighs more than a doubtful one; a text whose two nearest codewords are almost
equally far is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 4096  # n-gram hash buckets
PIECE = 1 << 20  # characters that are hashed at a time, so that memory stays bounded
SAMPLE_PER_LANGUAGE = 600  # different labelled texts per language that a fit uses at most
SHORT_WORDS = (1, 3, 12)  # a fit also sees the first words of its texts, since short texts occur too
RIDGE = 0.3
FIT_STEPS = 60  # of the search for the best weights
SHARPNESS = 4.0  # how fast the loss of a bit grows with its margin
AMBIGUOUS_BELOW = 0.5


def _letter_table() -> np.ndarray:
    """Per code point: its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, "uint32")
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


_LETTERS: list[np.ndarray] = []


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of one- to three-letter sequences; word borders count as a letter.

    The whole text is read.  A null text, or one without letters, gives zeros.
    """
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    counts = np.zeros(BUCKETS, "int64")
    for start in range(0, len(text or ""), PIECE):
        points = np.frombuffer(text[start : start + PIECE].encode("utf-32-le", "surrogatepass"), "<u4")
        letters = np.concatenate([[0], _LETTERS[0][points], [0]]).astype("uint32")
        letters = letters[(letters != 0) | np.concatenate([[True], letters[:-1] != 0])]
        if len(letters) < 3:
            continue
        ones = letters * np.uint32(2654435761)
        twos = ones[:-1] * np.uint32(31) ^ letters[1:] * np.uint32(2246822519)
        threes = twos[:-1] * np.uint32(31) ^ letters[2:] * np.uint32(3266489917)
        for grams in (ones[letters != 0], twos, threes):
            counts += np.bincount(grams >> np.uint32(20), minlength=BUCKETS)
    return counts


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Square roots of frequencies: rows of length one, in which common n-grams don't drown the rest."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)).astype("float32")


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language.

    Up to seven languages get every split of them into two camps; more get the
    best separated of several random codes.
    """
    if languages < 2:
        return np.ones((languages, 1), "float32")
    if languages <= 7:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where((splits >> np.arange(languages)[:, None]) & 1, 1, -1).astype("float32")
    length, rng = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(7)
    codes = [rng.choice([-1.0, 1.0], (languages, length)) for _ in range(200)]
    return max(codes, key=lambda c: -(c @ c.T - 2 * length * np.eye(languages)).max()).astype("float32")


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # (buckets + 1) x bits

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` and 0 if nothing can be told."""
        counts = ngram_counts(text)
        if not self.languages or not counts.any():
            return UNDETERMINED, 0.0
        margins = _scaled(counts) @ self.weights[:-1] + self.weights[-1]
        losses = np.logaddexp(0, -SHARPNESS * self.codes * margins).sum(axis=1)
        nearness = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        return self.languages[best], float(nearness[best] / nearness.sum())


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``docs`` that have a text and a language.

    At most ``per_language`` different texts of each language are used, chosen by
    a hash of the text, so copies count once; they reach the driver as n-gram
    counts only.  The fit's size depends neither on the corpus nor on its copies.
    No labelled rows give a model that answers ``und``.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    labelled = labelled.withColumn("key", F.xxhash64("text"))
    sizes = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((BUCKETS + 1, 1), "float32"))
    # Twice as many texts as wanted pass by their hash; those with the smallest hashes stay.
    chance = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, 2 * per_language / max(sizes[l], 1)))])
    share = F.pmod("key", F.lit(1_000_000_000))
    drawn = labelled.where(share < F.element_at(chance, F.col("lang")) * 1_000_000_000).dropDuplicates(["lang", "key"])
    first = F.row_number().over(Window.partitionBy("lang").orderBy(share, "key")) <= per_language
    drawn = drawn.withColumn("first", first).where("first").select("lang", "text")

    def features(batches):
        for batch in batches:
            pairs = zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True)
            texts = [(l, x) for l, t in pairs for x in (t, *_openings(t))]
            counts = [(l, ngram_counts(x)) for l, x in texts]
            rows = [(l, np.minimum(c, 2**31 - 1).astype("<u4")) for l, c in counts if c.any()]
            used = [np.flatnonzero(c) for _, c in rows]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([l for l, _ in rows], pa.string()),
                    "buckets": pa.array([u.astype("<u2").tobytes() for u in used], pa.binary()),
                    "counts": pa.array([c[u].tobytes() for (_, c), u in zip(rows, used, strict=True)], pa.binary()),
                }
            )

    sample = drawn.mapInArrow(features, "lang string, buckets binary, counts binary").collect()
    codes = codewords(len(languages))
    return LanguageModel(languages, codes, _ridge(sample, languages, codes))


def _openings(text: str) -> list[str]:
    words = text[: 40 * max(SHORT_WORDS)].split()
    return [" ".join(words[:n]) for n in SHORT_WORDS if len(words) > n]


def _ridge(sample: list, languages: list[str], codes: np.ndarray) -> np.ndarray:
    """Weights and offsets of least squares with every language weighing the same.

    Conjugate gradients need only products with the sparse features, so no matrix of
    buckets by buckets is made.
    """
    label = np.array([languages.index(row["lang"]) for row in sample], int)
    weight = len(sample) / np.maximum(np.bincount(label, minlength=len(languages)), 1)[label] / len(languages)
    sizes = np.array([len(row["buckets"]) // 2 + 1 for row in sample])
    starts = np.cumsum(sizes) - sizes
    # Every text has one more feature that is always 1, for the offset.
    bucket = np.concatenate([np.append(np.frombuffer(row["buckets"], "<u2"), BUCKETS) for row in sample]).astype("int32")
    value = np.concatenate([np.append(_scaled(np.frombuffer(row["counts"], "<u4")), 1) for row in sample]).astype("float32")
    ahead = lambda w: np.add.reduceat(value * w[bucket], starts)
    back = lambda r: np.bincount(bucket, value * np.repeat(r.astype("float32"), sizes), BUCKETS + 1)
    scale = 1 / (np.bincount(bucket, value * value * np.repeat(weight, sizes), BUCKETS + 1) + RIDGE)
    weights = np.zeros((BUCKETS + 1, codes.shape[1]), "float32")
    for bit in range(codes.shape[1]):
        w = np.zeros(BUCKETS + 1)
        rest = back(weight * codes[label, bit])
        step = scale * rest
        size = rest @ step
        for _ in range(FIT_STEPS):
            if size < 1e-9:
                break
            turned = back(weight * ahead(step)) + RIDGE * step
            length = size / (step @ turned)
            w += length * step
            rest = rest - length * turned
            before, size = size, rest @ (scale * rest)
            step = scale * rest + size / before * step
        weights[:, bit] = w
    return weights


def predictor(model: LanguageModel):
    """A column function: text to struct(language, score, ambiguous)."""

    @F.arrow_udf("language string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        languages = pa.array([l for l, _ in found], pa.string())
        scores = pa.array([s for _, s in found], pa.float64())
        ambiguous = pa.array([s < AMBIGUOUS_BELOW for _, s in found], pa.bool_())
        return pa.StructArray.from_arrays([languages, scores, ambiguous], ["language", "score", "ambiguous"])

    return identify


def identify_language(docs: DataFrame, model: LanguageModel, text: str | Column = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name``: language, score and whether the text is ambiguous."""
    return docs.withColumn(name, predictor(model)(F.col(text) if isinstance(text, str) else text))
