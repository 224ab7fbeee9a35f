"""Ranked lexical search: documents for each item of a benchmark, scored by blocked matrix products."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.benchmarks import items, words
from tidewater.llm.store import documents, saved

MOST_DOCUMENTS = 50
#: No term adds more than this times its weight to a score.
MOST_IMPACT = 1_000_000
#: Items of one tile, whose vocabulary is as small as their texts, and documents that meet it at once.
TILE_ITEMS, TILE_DOCUMENTS = 32, 1024
#: Stands for a missing doc_id within tasks, so that it comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of ``terms``, and which numbered terms it holds (``term``) how often (``tf``)."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, term, tf = [], [], []
            for text in batch.column(1):
                own = words(text.as_py())
                held = [(known[w], n) for w, n in Counter(own).items() if w in known]
                sizes.append(len(own))
                term.append([t for t, _ in held])
                tf.append([n for _, n in held])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(term, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "terms", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, terms long, term array<int>, tf array<long>")


def term_weights(df: np.ndarray, with_terms: int) -> np.ndarray:
    """Rare terms weigh more: 1000 times the logarithm of their rarity, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(n) + 1))) for n in df], np.int64)


class Tiles:
    """Scores documents against all items, a tile of items at a time."""

    def __init__(self, wanted: list[list[int]], weights: np.ndarray):
        self._tiles = []
        # Sums of so many products stay below 2 ** 53, so doubles hold them exactly in any order of adding.
        self._exact = max(1, 2**53 // (MOST_IMPACT * max(1, int(weights.max(initial=1)))))
        for first in range(0, len(wanted), TILE_ITEMS):
            own = wanted[first : first + TILE_ITEMS]
            vocabulary = np.unique(np.concatenate([np.array(t, np.int64) for t in own]))
            place = np.full(len(weights), -1)
            place[vocabulary] = np.arange(len(vocabulary))
            factors = np.zeros((len(vocabulary), len(own)))
            for k, terms in enumerate(own):
                factors[place[terms], k] = weights[terms]
            self._tiles.append((first, place, factors))

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
        """The first item of each tile, with the scores of ``count`` documents for its items."""
        for first, place, factors in self._tiles:
            at = place[term]
            inside = at >= 0
            impacts = np.zeros((count, len(factors)))
            impacts[doc[inside], at[inside]] = impact[inside]
            total = np.zeros((count, factors.shape[1]), np.int64)
            for i in range(0, len(factors), self._exact):
                total += (impacts[:, i : i + self._exact] @ factors[i : i + self._exact]).astype(np.int64)
            yield first, total


class Best:
    """The best documents of each item so far. Those that tie with the last one stay in the running by doc_id."""

    def __init__(self, count: int, most: int):
        self._most, self._least = most, np.ones(count, np.int64)
        self._held = [np.zeros(0, np.int64)] * 3
        self._room = 4 * count * most

    def offer(self, first: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self._least[first : first + scores.shape[1]])
        self._held = [np.concatenate(c) for c in zip(self._held, (item + first, scores[doc, item], doc_ids[doc]))]
        if len(self._held[0]) > self._room:
            self.chosen()

    def chosen(self) -> list[np.ndarray]:
        """Item, score and doc_id of the best, highest score and then smallest doc_id first."""
        item, score, doc_id = self._held
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self._held = [c[order][rank < self._most] for c in (self._held[0], score, doc_id)]
        last = rank == self._most - 1
        self._least[item[last]] = score[order][last]
        return self._held


def rank_documents(docs: DataFrame, benchmark: DataFrame, most: int = MOST_DOCUMENTS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``most`` best documents for each item.

    A term's share of the score grows with its rarity and its occurrences in
    the document, less so in long documents; all of it is whole-number
    arithmetic but for the logarithm. Documents without any of an item's terms
    are no match; equal scores rank by doc_id, rows without one last. Null
    texts have no terms, repeated rows are ranked each, and rows that share an
    item_id are one item. An empty table gives no rows.
    """
    spark = docs.sparkSession
    found = items(benchmark)
    numbers = {w: i for i, w in enumerate(sorted({w for texts in found.values() for text in texts for w in text}))}
    wanted = [sorted({numbers[w] for text in texts for w in text}) for texts in found.values()]
    held = saved(postings(docs, numbers), "postings")
    with_terms, all_terms = held.agg(F.count_if(F.col("terms") > 0), F.sum("terms")).first()
    df = np.zeros(len(numbers), np.int64)
    # At most one row for each term of the items.
    for row in held.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weights = term_weights(df, with_terms)
    shared = spark.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best = Tiles(*shared.value), Best(len(wanted), most)
        for whole in batches:
            for i in range(0, whole.num_rows, TILE_DOCUMENTS):
                batch = whole.slice(i, TILE_DOCUMENTS)
                term, tf = (batch.column(c).flatten().to_numpy() for c in ("term", "tf"))
                doc = np.repeat(np.arange(batch.num_rows), batch.column("term").value_lengths().to_numpy())
                # Python's integers, as the product can pass 64 bits.
                length = np.array([50 + 50 * n * with_terms // (all_terms or 1) for n in batch.column("terms").to_pylist()], np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])
                doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                for first, scores in tiles.scores(doc, term, impact, batch.num_rows):
                    best.offer(first, doc_ids, scores)
        item, score, doc_id = best.chosen()
        yield pa.record_batch([pa.array(item), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)], names=["item", "doc_id", "score"])

    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = held.mapInArrow(search, "item long, doc_id long, score long").withColumn("rank", place).filter(F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(found)), f"item long, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a folder for each item of its benchmark."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
