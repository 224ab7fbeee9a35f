"""Near-duplicate documents by SimHash fingerprints in a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import stars
from tidewater.llm.store import documents, saved
from tidewater.operators.components import components

SHINGLE_WORDS, MOST_BITS = 3, 3
SEED = 42
#: Children of an index node.
FANOUT = 8
#: Pairs of nodes, found links and index rows that a task holds at once.
PAIRS, LINKS, ROWS = 1 << 18, 1 << 20, 1 << 19


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in over half the hashes of the text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[size - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the signed ``bits`` of every whole text's fingerprint."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, bits long")


def linked(bits: np.ndarray, group: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links each id to the smallest that it reaches over at most ``most`` differing bits within its group.

    ``bits`` are in Gray order within each group. Runs of neighbours form
    nodes that keep the bits all their members share; two nodes whose shared
    bits differ in too many places are dropped with everything below them.
    """
    levels = [(bits, np.full(len(bits), ~np.uint64(0)), None)]
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        first = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1]
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
        starts = np.flatnonzero(place % FANOUT == 0)
        values, shared, _ = levels[-1]
        every, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
        levels.append((every, np.bitwise_and.reduceat(shared, starts) & ~(every ^ some), np.r_[starts, len(group)]))
        group = group[starts]
    top = np.arange(len(group))
    stack, found, held = [(len(levels) - 1, top, top)], [], 0
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(level, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        values, shared, starts = levels[level]
        near = np.bitwise_count((values[a] ^ values[b]) & shared[a] & shared[b]) <= most
        a, b = a[near], b[near]
        if level:
            wide = np.diff(starts)
            pair, child = np.nonzero(np.arange(FANOUT) < wide[a][:, None])
            a, b = starts[a[pair]] + child, b[pair]
            pair, child = np.nonzero(np.arange(FANOUT) < wide[b][:, None])
            a, b = a[pair], starts[b[pair]] + child
            once = a <= b
            stack.append((level - 1, a[once], b[once]))
        elif (a != b).any():
            found.append((ids[a[a != b]], ids[b[a != b]]))
            held += len(found[-1][0])
            if held > LINKS:
                found = [stars(*map(np.concatenate, zip(*found)))]
                held = len(found[0][0])
    return stars(*map(np.concatenate, zip(*found))) if found else (ids[:0], ids[:0])


def _rank(bits: Column) -> Column:
    """The place of a bit pattern in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def links(prints: DataFrame, most: int) -> DataFrame:
    """Links between distinct fingerprints (``bits``, ``node``) that differ in at most ``most`` bits.

    Of ``most + 1`` blocks of bits, two such fingerprints share at least one.
    So the index has one part for each block, turned to the front, and only
    fingerprints with the same front can link. Each node is linked to the
    smallest that it reaches there, never to all others.
    """
    width = 64 // (most + 1)
    turns = F.explode(F.array(*[
        F.struct(F.lit(t).alias("turn"), F.shiftleft("bits", t * width).bitwiseOR(F.shiftrightunsigned("bits", 64 - t * width) if t else F.lit(0)).alias("turned"))
        for t in range(most + 1)
    ]))
    rows = prints.select("node", turns.alias("t")).select("node", "t.turn", "t.turned", _rank(F.col("t.turned")).alias("rank"))
    rows = rows.withColumn("front", F.shiftrightunsigned("rank", 64 - width) * (most + 1) + F.col("turn"))
    dealt = rows.repartition("front").sortWithinPartitions("front", "rank").select("front", "turned", "node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def find(end: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, size
            front, turned, node = (np.concatenate(c) for c in zip(*held))
            cut = len(front) if end else int(np.searchsorted(front, front[-1]))
            held, size = [(front[cut:], turned[cut:], node[cut:])], len(front) - cut
            a, b = linked(turned[:cut].view(np.uint64), front[:cut], node[:cut], most)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        full = ROWS
        for batch in batches:
            held.append(tuple(c.to_numpy() for c in batch.columns))
            size += batch.num_rows
            if size >= full:
                yield from find(False)
                full = max(ROWS, 2 * size)
        if size:
            yield from find(True)

    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest doc_id that its links reach.

    Texts without words, null ones too, have fingerprint zero and link like
    any other. Rows that repeat a doc_id are all kept; rows without doc_id
    follow the others of their fingerprint. An empty table gives no rows.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(links(distinct.filter("node is not null"), most_bits))
    classes = distinct.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The classes of near-duplicate documents of a folder."""
    return near_duplicates(documents(spark, folder))
