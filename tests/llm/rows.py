"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.conftest import data_dir


def documents(spark: SparkSession, texts: list, extra: bool = False) -> DataFrame:
    """Texts, or (id, text) pairs, as a documents table; ``extra`` adds columns
    whose names an operator uses itself."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:
        for name in ("row", "doc", "rank", "n", "kept", "hash", "text_key", "suffix", "words", "tokens", "score"):
            df = df.selectExpr("*", f"'x' AS `{name}`")
    return df


def prose(seed: int, n_docs: int, n_words: int, vocabulary: int = 40) -> list[str]:
    """Made-up texts over a small vocabulary, so that word runs repeat."""
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(n_words))) for _ in range(n_docs)]


def given_documents(spark: SparkSession, scale: str = "sf0.001") -> DataFrame:
    return spark.read.parquet(data_dir(f"{scale}/documents.parquet"))
