"""Small corpora made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, source string, keep_id string, Tokens string, digest string"


def table(spark: SparkSession, texts: list, first_id: int = 0, sources: list | None = None) -> DataFrame:
    """Documents with columns whose names clash with those the operators add."""
    rows = [(first_id + i, t, sources[i] if sources else "a", "x", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def prose(seed: int, words: int, vocabulary: str = "river stone walked under the old bridge where people of that town met and spoke about rain") -> str:
    """Invented sentences."""
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary.split()) + (str(pick.randint(0, 99)) if pick.random() < 0.3 else "") for _ in range(words))


ODD_TEXTS = [None, "", "   ", "one", "One  two\tthree", "One two three", "One two three ", "Äpfel 漢字 😀", "word " * 30_000, None]
