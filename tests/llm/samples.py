"""Small documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, covered string, n int, kinds string, rate string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], source: str | None = "a", lang: str | None = "en") -> DataFrame:
    """Documents with further columns whose names the operators use inside."""
    rows = [(i, t, lang, source, len(t or ""), "x", 1, None, None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words: int, seed: int, alphabet: str = "abcdefghij") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice(alphabet) for _ in range(chance.randint(2, 6))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, repeated and very long texts; ids repeat and are not in order."""
    return [(7, None), (3, ""), (5, " \n\t "), (9, prose(30, 1)), (2, prose(30, 1)), (9, prose(30, 1)), (11, prose(60_000, 2)), (1, "É ß 東京 \U0001f600 don't"), (4, "a  b\n\n\nc   ")]
