"""Items of benchmarks (test questions and answers), and the words by which texts are compared with them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items go to every Python worker, so their texts may have so many bytes together; a larger benchmark is used in parts.
MOST_BYTES = 10_000_000

#: A word in an original text: digits, letters and all that is not ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWERED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, of which only A to Z are lower-cased."""
    return (text or "").encode().translate(_LOWERED).split()


def items(benchmark: DataFrame) -> dict[object, list[list[bytes]]]:
    """The words of each text by ``item_id``. Rows that share an item_id are one item."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; give it in parts of at most {MOST_BYTES}")
    found: dict[object, list[list[bytes]]] = {}
    for row in benchmark.select("item_id", "text").distinct().collect():
        found.setdefault(row["item_id"], []).append(words(row["text"]))
    return found
