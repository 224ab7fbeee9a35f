"""Collocations: phrases whose words stand together more often than their parts suggest, from exact counts.

Texts become blocks of word numbers. Level by level, each block finds its
phrases of two words, three and so on, as pairs of the shorter phrases that
start at neighbouring places, and puts their counts into a quotient filter.
The filters of all blocks are merged shard by shard. Only phrases that are
frequent in all blocks together get numbers, which go back to the blocks and
are paired at the next level.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import discard, documents, saved

LEAST_COUNT, MOST_WORDS, MOST_PHRASES = 100, 5, 2000
#: A phrase is left out if a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 100
#: Words that a task collects before it writes blocks, and words of the corpus for each shard of the filters.
BLOCK_WORDS, SHARD_WORDS = 4_000_000, 2_000_000
#: Longer texts are read in parts, cut between pieces.
PART_BYTES = 8_000_000

#: A-Z become lower case, and marks that end a piece a point.
_MARKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes(ord(".") if b in _MARKS else b for b in range(256)).lower()
NONE = np.uint32(0xFFFFFFFF)
FILTER = "block long, shard int, keys binary, counts binary"


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte by byte, as their upper bytes are much alike."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class _Numbers(dict):
    """Words by order of appearance."""

    def __missing__(self, word: object) -> int:
        self[word] = len(self)
        return self[word]


def _parts(text: str | None) -> Iterator[list[bytes]]:
    """A text's words, with a point between pieces and at the end."""
    data = (text or "").encode().translate(_PLAIN) + b"."
    start = 0
    while start < len(data):
        end = data.rfind(b".", start, start + PART_BYTES) + 1 or data.find(b".", start) + 1
        yield data[start:end].replace(b".", b" . ").split()
        start = end


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language each, as numbers.

    ``words`` are the distinct ones in the order of their hashes, ``counts``
    says how often each occurs and ``size`` how often all do. ``places`` has
    the index of each word of the texts, and NONE where a piece ends.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal made
            for lang, (numbers, parts) in held.items():
                places = np.concatenate(parts)
                # The end of a piece has number 0.
                words = list(numbers)[1:]
                order = np.argsort(_hashes(words), kind="stable")
                index = np.full(len(numbers), NONE)
                index[order + 1] = np.arange(len(order))
                counts = np.bincount(places, minlength=len(numbers))[1:][order]
                columns = [[made], [lang], [int(counts.sum())], [b" ".join([words[i] for i in order])], [packed(counts)], [packed(index[places])]]
                yield pa.record_batch([pa.array(c) for c in columns], names=["block", "lang", "size", "words", "counts", "places"])
                made += 1

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers, parts = held.setdefault(lang, (_Numbers({b".": 0}), []))
                for words in _parts(text.as_py()):
                    parts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                    size += len(words)
                if size >= BLOCK_WORDS:
                    yield from rows()
                    held, size = {}, 0
        yield from rows()

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(lang.alias("lang"), "text").mapInArrow(read, "block long, lang string, size long, words binary, counts binary, places binary")


def merged_words(read: DataFrame, shards: int, least: int) -> DataFrame:
    """The word counts of all blocks, added up shard by shard; a word's hash names its shard.

    The rows are those of ``merged``, with ``lang`` and ``phrase`` in place of a pair.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                words, counts = row.words.split(), unpacked(row.counts)
                cuts = np.searchsorted(_hashes(words), np.arange(shards + 1, dtype=np.uint64) * (2**32 // shards))
                parts = [(row.block, k, row.lang, b" ".join(words[a:b]), packed(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pd.DataFrame(parts, columns=["block", "shard", "lang", "words", "counts"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        shard, numbers = int(rows["shard"].iloc[0]), _Numbers()
        own = [np.fromiter(map(numbers.__getitem__, zip(repeat(lang), words.split())), np.int64) for lang, words in zip(rows["lang"], rows["words"])]
        totals = np.bincount(np.concatenate(own), np.concatenate([unpacked(c) for c in rows["counts"]])).astype(np.int64)
        ids, often = _new_numbers(totals >= least, shard, shards)
        out = [(b, shard, packed(ids[at]), None, None, None, None) for b, at in zip(rows["block"], own)]
        names = [name for name, kept in zip(numbers, totals >= least) if kept]
        out.append((None, shard, None, often, [lang for lang, _ in names], [word.decode() for _, word in names], totals[totals >= least]))
        return pd.DataFrame(out, columns=["block", "shard", "ids", "id", "lang", "phrase", "f"]).astype({"block": "Int64"})

    parts = read.select("block", "lang", "words", "counts").mapInPandas(split, "block long, shard int, lang string, words binary, counts binary")
    return parts.groupBy("shard").applyInPandas(merge, "block long, shard int, ids binary, id array<long>, lang array<string>, phrase array<string>, f array<long>")


def _new_numbers(often: np.ndarray, shard: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that no other shard gives: one for each entry, NONE for rare ones, and those of the frequent ones alone."""
    numbers = np.arange(often.sum()) * shards + shard
    ids = np.full(len(often), NONE)
    ids[often] = numbers
    return ids, numbers


class QuotientFilter:
    """Counts of pairs of numbers below ``2 ** bits``, without loss.

    An invertible mix spreads the pairs evenly. Its upper bits, the quotient,
    name the shard; the remainder is kept whole, in as few bytes as it needs.
    """

    _FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, bits: int, quotient_bits: int):
        self._bits, self._all = np.uint64(bits), np.uint64((1 << 2 * bits) - 1)
        self._turn, self._rest = np.uint64(bits), np.uint64(2 * bits - quotient_bits)
        self._width = max(1, (2 * bits - quotient_bits + 7) // 8)

    def mix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        x = left.astype(np.uint64) << self._bits | right
        x ^= x >> self._turn
        x = x * np.uint64(self._FACTOR) & self._all
        return x ^ x >> self._turn

    def pairs(self, shard: int, remainders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers behind a shard's remainders."""
        x = np.uint64(shard) << self._rest | remainders
        x ^= x >> self._turn
        x = x * np.uint64(pow(self._FACTOR, -1, 1 << 64)) & self._all
        x ^= x >> self._turn
        return x >> self._bits, x & (np.uint64(1) << self._bits) - np.uint64(1)

    def shards(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """Each shard's part of sorted ``keys``, as bytes of remainders and packed counts."""
        shard = keys >> self._rest
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(keys) else []
        lower = (keys & (np.uint64(1) << self._rest) - np.uint64(1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self._width]
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            yield int(shard[a]), lower[a:b].tobytes(), packed(counts[a:b])

    def remainders(self, data: bytes) -> np.ndarray:
        lower = np.frombuffer(data, np.uint8).reshape(-1, self._width)
        return np.pad(lower, ((0, 0), (0, 8 - self._width))).view("<u8").ravel()


def _neighbours(places: np.ndarray, counter: QuotientFilter) -> tuple[np.ndarray, np.ndarray]:
    """Where two phrases start at neighbouring places, and the mixed pair there."""
    at = np.flatnonzero((places[:-1] != NONE) & (places[1:] != NONE))
    return at, counter.mix(places[at], places[at + 1])


def _block_rows(block: int, places: np.ndarray, counter: QuotientFilter) -> pd.DataFrame:
    """A block's places, in a row without a shard, and the filter of their pairs."""
    keys, counts = np.unique(_neighbours(places, counter)[1], return_counts=True)
    rows = [(block, None, packed(places), None), *((block, *part) for part in counter.shards(keys, counts))]
    return pd.DataFrame(rows, columns=["block", "shard", "keys", "counts"]).astype({"shard": "Int32"})


def _numbering(counter: QuotientFilter, before: QuotientFilter | None = None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Puts the numbers of frequent words or phrases where they start in a block, and counts their pairs.

    ``before`` is the filter that counted the phrases; without it the block's places are still indexes of its words.
    """

    def number(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        places = unpacked(block["places"].iloc[0])
        # The entries come back in the order in which they were sent; the last one stands for the ends of pieces.
        ids = np.concatenate([*map(unpacked, found.sort_values("shard")["ids"]), [NONE]]).astype(np.uint32)
        if before is None:
            numbered = ids[np.minimum(places, len(ids) - 1)]
        else:
            numbered = np.full(len(places), NONE)
            at, keys = _neighbours(places, before)
            numbered[at] = ids[np.unique(keys, return_inverse=True)[1]]
        return _block_rows(block["block"].iloc[0], numbered, counter)

    return number


def merged(filters: DataFrame, counter: QuotientFilter, shards: int, least: int) -> DataFrame:
    """The filters of all blocks, added up shard by shard.

    Frequent pairs get a number. One row per shard lists them (``id``,
    ``left``, ``right``, ``f``), and one per block and shard holds the numbers
    of that filter's entries in their order, NONE for rare ones.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        own = [counter.remainders(k) for k in rows["keys"]]
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(c) for c in rows["counts"]])).astype(np.int64)
        often = totals >= least
        ids, numbers = _new_numbers(often, shard, shards)
        left, right = counter.pairs(shard, keys[often])
        back = np.split(ids[at], np.cumsum([len(k) for k in own])[:-1])
        out = [(b, shard, packed(i), None, None, None, None) for b, i in zip(rows["block"], back)]
        out.append((None, shard, None, numbers, left.astype(np.int64), right.astype(np.int64), totals[often]))
        return pd.DataFrame(out, columns=["block", "shard", "ids", "id", "left", "right", "f"]).astype({"block": "Int64"})

    return filters.groupBy("shard").applyInPandas(merge, "block long, shard int, ids binary, id array<long>, left array<long>, right array<long>, f array<long>")


def _filter_for(phrases: DataFrame, shards: int) -> QuotientFilter:
    bits = max(1, int(phrases.agg(F.max("id")).first()[0] or 0).bit_length())
    if bits > 32:
        raise ValueError("more than 2 ** 32 frequent phrases of one length; ask for a higher least count")
    return QuotientFilter(max(bits, (shards.bit_length() + 1) // 2), shards.bit_length() - 1)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that occur at least ``least`` times in a language, and each language's size.

    Phrases: ``lang``, ``phrase``, ``size`` (its words), ``f`` and ``longer``,
    the occurrences of the most frequent phrase one word longer around it
    (null if none is frequent). Languages: ``lang`` and ``n``, all its words.
    """
    state = read = saved(blocks(docs), "word-blocks")
    sizes = saved(read.groupBy("lang").agg(F.sum("size").alias("n")), "language-sizes")
    # A power of two, so that the upper bits of a hash or a mixed pair are its shard.
    shards = 1 << int((read.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS).bit_length()
    found = saved(merged_words(read, shards, least), "phrase-filters")
    words = found.filter("block is null").select(F.explode(F.arrays_zip("id", "lang", "phrase", "f")).alias("p"))
    level = saved(words.select("p.*", F.col("p.phrase").alias("last")), "phrases-1")
    counter, before = _filter_for(level, shards), None
    levels = []
    for size in range(2, most_words + 1):
        places = state if before is None else state.filter("shard is null").withColumnRenamed("keys", "places")
        ids = found.filter("block is not null").select("block", "shard", "ids")
        following = places.select("block", "places").groupBy("block").cogroup(ids.groupBy("block")).applyInPandas(_numbering(counter, before), FILTER)
        following = saved(following, "phrase-places")
        discard(found, state)
        state = following
        found = saved(merged(state.filter("shard is not null"), counter, shards, least), "phrase-filters")
        pairs = found.filter("block is null").select(F.explode(F.arrays_zip("id", "left", "right", "f")).alias("p")).select("p.*")
        texts = pairs.join(level.select(F.col("id").alias("left"), "lang", "phrase"), "left").join(level.select(F.col("id").alias("right"), "last"), "right")
        longer = saved(texts.select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "f", "left", "right"), f"phrases-{size}")
        around = longer.select(F.explode(F.array("left", "right")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("longer"))
        levels.append(level.join(around, "id", "left").select("lang", "phrase", F.lit(size - 1).alias("size"), "f", "longer"))
        level, before, counter = longer, counter, _filter_for(longer, shards)
    discard(found, state)
    levels.append(level.select("lang", "phrase", F.lit(most_words).alias("size"), "f", F.lit(None).cast("long").alias("longer")))
    return reduce(DataFrame.unionByName, levels), sizes


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` strongest phrases of two or more words for each ``lang`` (null: ``und``).

    ``a``, ``l``, ``r`` and ``n`` count the phrase, its first part, its rest
    and all words; ``score`` is 1000 * a * n / (l * r), rounded down, at the
    cut where it is least. Phrases never reach over a mark that ends a piece.
    Those that hardly occur outside a longer frequent phrase are left out.
    Null texts have no words, repeated rows count each, and an empty table
    gives no rows.
    """
    phrases, sizes = frequent_phrases(docs, least, most_words)
    alone = phrases.filter("size > 1").filter(F.coalesce(F.lit(100) * F.col("longer") < F.lit(COVERED_PERCENT) * F.col("f"), F.lit(True)))
    words = F.split("phrase", " ", -1)
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = alone.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    counts = lambda text, count: phrases.select("lang", F.col("phrase").alias(text), F.col("f").alias(count))
    cuts = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * wide("a") * wide("n"), wide("l") * wide("r"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = weakest.withColumn("rank", place).filter(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in a folder's documents."""
    return mine_collocations(documents(spark, folder))
