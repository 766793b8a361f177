"""Prepares the ``documents`` table for training a language model.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs, sf_dir)``:
it works on every document that the step before it kept, and ``sf_dir`` is the folder
with the other tables.  All but the last return the columns of ``documents``; the
last returns tokens.  ``run`` writes each step's result as Parquet and reads it again
for the next.

Null and empty texts pass through every filter but the classifier, which scores them as
empty; their tokens are an empty list.  Rows that repeat an id are judged one by one.  An
empty table gives an empty result, and without labels or benchmark items nothing is dropped for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.byte_pairs import decode, encode
from feedstream.llm.decontamination import without_benchmark_text
from feedstream.llm.line_runs import without_repeated_lines
from feedstream.llm.near_copies import without_near_copies
from feedstream.llm.quality import REJECT_BELOW, learn_quality, quality_score
from feedstream.llm.tables import saved
from feedstream.llm.vocabulary import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, doesn't reject."""
    weights = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_score(docs, weights).where(F.col("score") >= REJECT_BELOW).select("doc.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those left without text go.
    ``n_chars``, if there, is the length of what is left."""
    cut = without_repeated_lines(docs).where("n_deleted = 0 OR n_deleted < n_lines")
    kept = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in kept:
        kept["n_chars"] = F.when(F.col("n_deleted") > 0, F.length("text")).otherwise(kept["n_chars"])
    return cut.select(*[column.alias(c) for c, column in kept.items()])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the text that these ``decoded`` to."""
    with open(tokenizer_file(), encoding="utf-8") as f:
        tokenizer = f.read()
    ids = encode(docs.select("doc_id", "text"), tokenizer).select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
    # Written first, so that a task doesn't hold an encoder and a decoder at once.
    return decode(saved(ids, "ids"), tokenizer)


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", cut_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
