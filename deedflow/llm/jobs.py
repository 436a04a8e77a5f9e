"""One function per corpus job, each taking ``(spark, tables_dir)`` and returning its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.alignment import weigh_links
from deedflow.llm.chat import canonical_turns, format_chat, loss_text, read_turns
from deedflow.llm.contamination import find_contamination
from deedflow.llm.language import fit, identify_language
from deedflow.llm.packing import pack
from deedflow.llm.pages import extract_text
from deedflow.llm.passages import repeated_passages
from deedflow.llm.periodic import periodic_runs
from deedflow.llm.quality import clean_lines
from deedflow.llm.secret_scan import example_findings, scan, train
from deedflow.llm.sharding import shard_documents
from deedflow.llm.simhash import near_duplicate_groups
from deedflow.sources.tables import read_table


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near copies."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The quarter whose ids have a CRC-32 remainder of 2 by 4 is held out, so that
    accuracy can be measured on it.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.where(F.coalesce(~held_out, F.lit(False))))
    return identify_language(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language.language").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.ambiguous").alias("ambiguous"),
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token sequences whose lengths are powers of two: one row per sequence."""
    sequences = pack(read_table(spark, tables_dir, "documents"))
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it stays in the corpus."""
    judged = clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{m}" for m in measures])


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records (``conv_id``, ``record`` as JSON) and digest what can be read back from the training text."""
    chats = format_chat(canonical_turns(records))
    read = chats.select("conv_id", "layout", "formatted", read_turns(F.col("formatted")).alias("said"), loss_text(F.col("segments")).alias("learnt"))
    lines = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share with an earlier document."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, word for word or reworded."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string in the documents that looks like a secret, and whether it is one; secrets are shown by hash only."""
    found = scan(read_table(spark, tables_dir, "documents"), train(example_findings(spark)))
    shown = F.when(F.col("is_secret"), F.sha2("candidate", 256)).otherwise(F.col("candidate"))
    return found.select("doc_id", "number", F.length("candidate").alias("length"), shown.alias("finding"), "probability", "is_secret")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, weighed by the whole corpus."""
    return weigh_links(read_table(spark, tables_dir, "documents"))


def deal_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, out of 24 of near equal bytes, and its slot there."""
    places = shard_documents(read_table(spark, tables_dir, "documents"), shards=24)
    law, regrown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return places.select("doc_id", "size", "text_crc32", law, "shard", "slot", regrown)


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its longest run by periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Equal quotients give equal doubles, and different ones stay apart while length times period is below 2^52.
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    best = found.withColumn("best", F.array_max(ranked))
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
