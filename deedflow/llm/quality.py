"""Quality rules that clean lines first and judge documents afterwards.

Every line is held against rules for navigation, boilerplate and punctuation.
Failing lines are removed, and a document that loses too much of its text that
way is rejected.  Repetition within a document is measured on three-word windows.
All rules are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3  # words
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
LEAST_KEPT = 50  # per cent of the characters
#: Phrases of notices, licences and page furniture, in lower case; they count as whole words.
BOILERPLATE = (
    r"(?<![\p{L}\p{N}])(?:all rights reserved|cookie policy|privacy policy|terms of use|terms of service|enable javascript|javascript is disabled|"
    "click here|read more|sign up|log in|subscribe to|follow us|share this|back to top|skip to content|lorem ipsum|"
    "this work is licensed under|licensed under the|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)"
    r"(?![\p{L}\p{N}])"
)
BOILERPLATE_CHARS = 200  # a longer line is prose that mentions such a phrase
SEPARATORS = r"\s[|»›>·•/]\s"
MOST_SEPARATORS = 3
MOST_SYMBOLS = 10  # per cent of a line's characters


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def removed_characters(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_fails(line: Column) -> Column:
    """True for navigation, boilerplate, shouting, symbol noise and lines without letters."""
    lower = F.lower(line)
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]+", ""))
    return (
        (letters == 0)
        | (removed_characters(line, SEPARATORS) >= 3 * MOST_SEPARATORS)
        | ((F.length(line) <= BOILERPLATE_CHARS) & lower.rlike(BOILERPLATE))
        | (100 * removed_characters(line, SYMBOLS) > MOST_SYMBOLS * F.length(line))
        | line.rlike(r"!!.*!!.*!!")
    )


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the array holds twice or more.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours and the work grows with n log n.
    """
    last = F.size(words) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    return F.sort_array(F.transform(starts, lambda i: F.struct(window(i).alias("hash"), i.alias("at"))))


def _covered(ordered: Column) -> Column:
    """Start positions, in order, of windows that equal a neighbour in ``ordered``."""
    same = lambda x, i, step: F.coalesce(F.get(ordered, i + step)["hash"] == x["hash"], F.lit(False))
    double = F.transform(
        ordered, lambda x, i: F.when(same(x, i, 1) | F.when(i > 0, same(x, i, -1)).otherwise(False), x["at"])
    )
    return F.sort_array(F.array_compact(double))


def _union_length(starts: Column) -> Column:
    """Words that windows at these positions cover together."""
    own = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: measures, verdicts and the text without its failing lines.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``base_failed`` marks documents that are too short or too repetitive, and
    ``kept`` those that pass that and lose at most half of their characters with
    their failing lines.  A null text counts as empty.  Columns of ``docs`` keep
    their values; one named ``quality`` is replaced.
    """
    whole = F.coalesce(F.col("__text"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "quality"]
    step = docs.select(F.struct(*others).alias("__row"), F.col(text).alias("__text"))
    step = step.select("__row", whole.alias("__text"), words_of(whole).alias("__words"), F.split(whole, "\n").alias("__lines"))
    step = step.withColumn("__ordered", repeated_words(F.col("__words")))
    step = step.withColumn("__starts", _covered(F.col("__ordered"))).drop("__ordered")
    full = F.filter("__lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = step.withColumn("__full", full)
    step = step.withColumn("__good", F.filter("__full", lambda line: ~line_fails(line)))
    n_words, n_repeat = F.size("__words").cast("long"), _union_length(F.col("__starts"))
    step = step.select(
        "__row",
        n_words.alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        removed_characters(F.col("__text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("__full") - F.size(F.array_distinct("__full"))).cast("long").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
        F.array_join("__good", "\n").alias("clean_text"),
        F.length(F.array_join("__full", "")).alias("__chars"),
        F.length(F.array_join("__good", "")).alias("__left"),
    )
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    step = step.withColumn("base_failed", base)
    step = step.withColumn("kept", ~F.col("base_failed") & (100 * F.col("__left") >= LEAST_KEPT * F.col("__chars")))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    return step.select("__row.*", F.struct(*measures).alias("quality"))
