"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import documents, saved
from tidewater.llm.tokens import encoder

#: Pieces that one island packs; more pieces mean more islands, never larger ones.
ISLAND_PIECES = 4096
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and end id, cut to pieces that fit a sequence.

    Only documents over ``capacity`` are cut, and only their first piece may be
    shorter than it. A null text counts as empty. ``keep_ids`` adds the ids of
    each piece as little-endian unsigned 32-bit integers.
    """
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % capacity or capacity
                cuts = [0, *range(first, total + 1, capacity)] if total > capacity else [0, total]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, i, a, b - a, zlib.crc32(part), *((part,) if keep_ids else ())))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    if keep_ids:
        schema = schema.append(pa.field("ids", pa.binary()))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


Bins = list[tuple[int, ...]]


def best_fit(lengths: list[int], capacity: int, bins: Bins = ()) -> Bins:
    """Puts each length into the fullest bin that has room, else into a new one."""
    full = [b for b in bins if sum(b) == capacity]
    by_room: dict[int, list[tuple[int, ...]]] = {}
    rooms = 0
    for b in bins:
        if room := capacity - sum(b):
            by_room.setdefault(room, []).append(b)
            rooms |= 1 << room
    for n in lengths:
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, ()
        if room == n:
            full.append((*b, n))
        else:
            by_room.setdefault(room - n, []).append((*b, n))
            rooms |= 1 << (room - n)
    return full + [b for left in by_room.values() for b in left]


def inject(bins: Bins, donated: Bins, capacity: int) -> Bins:
    """Crossover: takes over whole donated bins and mends the rest.

    Donated bins that ask for more pieces of a length than there are stay out.
    Bins that held the same pieces are emptied, least filled first, and what
    they held besides is put back by best fit, longest first.
    """
    stock = Counter(n for b in bins for n in b)
    taken: Counter = Counter()
    new = []
    for b in donated:
        wanted = Counter(b)
        if all(taken[n] + k <= stock[n] for n, k in wanted.items()):
            taken += wanted
            new.append(b)
    kept, displaced = [], []
    for b in sorted(bins, key=sum):
        if any(taken[n] for n in b):
            for n in b:
                if taken[n]:
                    taken[n] -= 1
                else:
                    displaced.append(n)
        else:
            kept.append(b)
    return best_fit(sorted(displaced, reverse=True), capacity, new + kept)


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer bins are better; among as many, unevenly filled ones, which leave larger gaps."""
    return -len(bins), sum(sum(b) ** 2 for b in bins)


def evolve(lengths: list[int], capacity: int, start: list[Bins], migrants: Bins, rounds: int, seed: int) -> Bins:
    """The best bins that a small population finds; ends early when none fewer are possible."""
    chance = random.Random(seed)
    least = math.ceil(sum(lengths) / capacity)
    population = list(start) or [best_fit(sorted(lengths, reverse=True), capacity)]
    while len(population) < 4:
        shuffled = list(lengths)
        chance.shuffle(shuffled)
        population.append(best_fit(shuffled, capacity))
    if migrants:
        population.append(inject(max(population, key=fitness), migrants, capacity))
    for _ in range(rounds):
        population.sort(key=fitness, reverse=True)
        if len(population[0]) <= least:
            break
        one, other = population[0], chance.choice(population[1:])
        if chance.random() < 0.5:
            one, other = other, one
        filled = sorted(other, key=sum, reverse=True)[: max(1, len(other) // 2)]
        child = inject(one, chance.sample(filled, max(1, len(filled) // 2)), capacity)
        population[-1] = child
    return max(population, key=fitness)


def _numbers(bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    return np.array([n for b in bins for n in b], dtype=np.int32), np.array([len(b) for b in bins], dtype=np.int32)


def _bins(lengths: bytes, sizes: bytes) -> Bins:
    flat, ends = np.frombuffer(lengths, np.int32).tolist(), np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
    return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]


def _known(elites: DataFrame, islands: int):
    """What each island knows: its own elite and, if there are others, the previous island's."""
    own = elites.withColumn("_from", F.col("_island"))
    sent = own.withColumn("_island", F.pmod(F.col("_island") + 1, F.lit(islands)))
    return (own.unionByName(sent) if islands > 1 else own).groupBy("_island")


def pack(items: DataFrame, capacity: int, epochs: int = 2, rounds: int = 12) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    A grouping genetic algorithm on islands: each island packs its own share
    of the pieces. Pieces of equal length are interchangeable, so bins are
    multisets of lengths, and after each epoch an island's well filled bins
    migrate to the next island, which fills them with its own pieces. Pieces
    of full length take no part. All other columns are kept.
    """
    spark = items.sparkSession
    numbered = items.withColumn("_row", F.monotonically_increasing_id())
    whole = numbered.filter(F.col("length") == capacity)
    loose = numbered.filter(F.col("length") < capacity)
    islands = max(1, math.ceil(loose.count() / ISLAND_PIECES))
    loose = loose.withColumn("_island", F.pmod(F.xxhash64("_row"), F.lit(islands)))
    # The rows are few bytes but much work, so they must not be gathered in partitions of a fixed size.
    loose = loose.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_island")
    elites = spark.createDataFrame([], "_island long, lengths binary, sizes binary")

    def search(island: int, group: pd.DataFrame, known: pd.DataFrame) -> Bins:
        lengths = sorted(group["length"].tolist(), reverse=True)
        own, sent = [], []
        for at, a, b in zip(known["_from"], known["lengths"], known["sizes"]):
            (own if at == island else sent).append(_bins(a, b))
        migrants = [b for bins in sent for b in bins if sum(b) >= 0.99 * capacity]
        return evolve(lengths, capacity, own, migrants, rounds, island)

    def elite(key, group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame({"_island": [], "lengths": [], "sizes": []})
        lengths, sizes = _numbers(search(int(key[0]), group, known))
        return pd.DataFrame({"_island": [key[0]], "lengths": [lengths.tobytes()], "sizes": [sizes.tobytes()]})

    def place(key, group: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return group.assign(sequence_id=[], offset=[])[columns]
        lengths, sizes = _numbers(search(int(key[0]), group, known))
        before = np.cumsum(lengths, dtype=np.int64) - lengths
        sequence = np.repeat(np.arange(len(sizes)), sizes)
        offset = before - before[np.cumsum(sizes) - sizes][sequence]
        slots = np.argsort(lengths, kind="stable")
        group = group.sort_values(["length", "_row"])
        return group.assign(sequence_id=(int(key[0]) << 32) + sequence[slots], offset=offset[slots])[columns]

    columns = [*items.columns, "sequence_id", "offset"]
    for _ in range(epochs - 1):
        found = loose.select("_island", "length").groupBy("_island").cogroup(_known(elites, islands)).applyInPandas(elite, elites.schema)
        elites = saved(found, "packing-elites")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema) + ", sequence_id long, offset long"
    packed = loose.groupBy("_island").cogroup(_known(elites, islands)).applyInPandas(place, schema)
    return packed.unionByName(whole.select(*items.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: where it lies in its document (``start``, ``length``),
    the crc32 of its ids, and its place (``sequence_id``, ``offset``). Null
    and empty texts are pieces of their end id alone; repeated rows are packed
    each; an empty table gives no rows; other columns are ignored.
    """
    return pack(saved(pieces(docs, tokenizer_file, end_id, capacity, keep_ids), "packing-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder packed into sequences of 1024 byte-level tokens."""
    return pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
