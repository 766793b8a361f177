"""Corpus reports: each applies one operator to the whole ``documents`` table and
returns a compact digest of its result, one row per document.  Every report is a
function of ``(spark, tables_dir)``, the folder that holds the Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.byte_pairs import decode, encode
from feedstream.llm.decontamination import benchmark_overlap
from feedstream.llm.exact_copies import exact_copies
from feedstream.llm.language_model import score_texts
from feedstream.llm.licences import licence_notices
from feedstream.llm.line_runs import without_repeated_lines
from feedstream.llm.near_copies import near_copies
from feedstream.llm.piece_counts import piece_counts
from feedstream.llm.quality import REJECT_BELOW, fold, learn_quality, quality_score
from feedstream.llm.repeated_bytes import without_repeated_bytes
from feedstream.llm.secrets import secret_spans
from feedstream.llm.tables import numbered
from feedstream.llm.vocabulary import tokenizer_file


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and from which items."""
    overlap = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays for it."""
    return exact_copies(_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def repeated_line_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without later copies of line runs, and how many lines went."""
    return without_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "n_lines", "n_deleted", "text"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies by 4-word shingles, named by its smallest id."""
    return near_copies(numbered(_table(spark, tables_dir, "documents")), shingle=4).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; a seventh of them is held out of the model."""
    part = fold(F.col("doc_id"), 7)
    return score_texts(_table(spark, tables_dir, "documents"), held_out=part == 2, tuning=part == 3)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good; a fifth of the labels is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    weights = learn_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return quality_score(docs.select("doc_id", "text"), weights).select(
        "doc.doc_id",
        F.coalesce(fold(F.col("doc.doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts of those in plain sight, and all spans."""
    found = secret_spans(_table(spark, tables_dir, "documents").select("doc_id", "text")).withColumn(
        "plain", F.filter("spans", lambda s: s["path"] == "")
    )
    return found.select(
        "doc.doc_id",
        *[
            F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document."""
    return licence_notices(_table(spark, tables_dir, "documents"))


def _tokenizer() -> str:
    with open(tokenizer_file(), encoding="utf-8") as f:
        return f.read()


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and the text that they decode to."""
    docs, tokenizer = _table(spark, tables_dir, "documents"), _tokenizer()
    ids = encode(docs.select("doc_id", "text"), tokenizer).select("doc.doc_id", "ids")
    return decode(ids, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_counts(docs, _tokenizer()).select("doc.doc_id", "n_words", "n_pieces")


def repeated_byte_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that lie in strings of 200 bytes found anywhere else, and
    what is left without them."""
    return without_repeated_bytes(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
