"""Benchmark decontamination: test questions and answers found in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.benchmarks import WORD, items, words
from tidewater.llm.store import documents

WINDOW_WORDS = 10
FOUND = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


class Passages:
    """Finds every window of consecutive words of the items, in one pass over a text.

    Each window holds a whole step of half its length, counted from the start
    of its item. So the automaton needs the steps alone, a tenth of what all
    windows would take, and the windows around a step that is found are
    looked up. An item shorter than a window is one.
    """

    def __init__(self, found: dict[object, list[list[bytes]]], window: int = WINDOW_WORDS):
        self._window, self._step = window, max(1, window // 2)
        self._owners: dict[bytes, set[str]] = {}
        steps: dict[bytes, int] = {}
        for item_id, texts in found.items():
            for text in filter(None, texts):
                size = min(window, len(text))
                for i in range(len(text) - size + 1):
                    owners = self._owners.setdefault(b" ".join(text[i : i + size]), set())
                    owners |= {str(item_id)} if item_id is not None else set()
                width = size if size < window else self._step
                for i in range(0, len(text) - width + 1, self._step):
                    steps[b" ".join(text[i : i + width])] = width
        # Bytes are given as characters of the same number, which the automaton can read.
        self._automaton = ahocorasick.Automaton()
        for step, width in steps.items():
            self._automaton.add_word(f" {step.decode('latin-1')} ", width)
        self._automaton.make_automaton()

    def find(self, text: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Which words of a text lie in a window, and the items whose windows occur, in order."""
        hit = np.zeros(len(text), bool)
        if not self._owners or not text:
            return hit, []
        joined = f" {b' '.join(text).decode('latin-1')} "
        steps = list(self._automaton.iter(joined))
        if not steps:
            return hit, []
        # Where the space after each word stands.
        ends = np.cumsum([len(w) + 1 for w in text])
        tried, met = set(), set()
        for end, width in zip(np.searchsorted(ends, [at for at, _ in steps]) + 1, (width for _, width in steps)):
            # A short item's own words, and all windows that hold the step.
            around = [(start, self._window) for start in range(max(0, end - self._window), end - width + 1)]
            for start, size in {(end - width, width), *around} - tried:
                tried.add((start, size))
                window = b" ".join(text[start : start + size])
                if start + size <= len(text) and window in self._owners:
                    hit[start : start + size] = True
                    met.add(window)
        return hit, sorted(set().union(*(self._owners[w] for w in met)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The parts of each document that repeat ``window`` consecutive words of a benchmark item.

    One row per document: ``n_words``, ``n_hit`` (words in such a part),
    ``items`` (their item_ids as text, sorted) and ``spans`` (``start`` and
    ``end`` of each unbroken part in code points of the original text).
    Items of fewer words must occur whole, those without words never do. A
    null text has no words; items without an item_id count but are not named;
    repeated rows are all kept; an empty table gives no rows.
    """
    passages = docs.sparkSession.sparkContext.broadcast(Passages(items(benchmark), window))

    def spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
        places = [m.span() for m in WORD.finditer(text)]
        borders = np.flatnonzero(np.diff(np.r_[False, hit, False]))
        return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(borders[::2], borders[1::2])]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = passages.value.find
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                own = words(text)
                hit, met = find(own)
                n = int(hit.sum())
                rows.append((doc_id, len(own), n, met, spans(text, hit) if n else []))
            columns = zip(*rows) if rows else [[]] * len(FOUND)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far the documents of a folder repeat its benchmark."""
    found = find_benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"), "spans")
