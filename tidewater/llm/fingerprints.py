"""Document fingerprints by consistent weighted sampling, for comparing texts without keeping them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import documents

SHINGLE_WORDS = 5
#: Samples in a fingerprint, of 16 bits each; a likeness is off by about 0.04.
SAMPLES = 128
#: Texts of so many bytes are handled at once, and the draws of so many terms.
BLOCK_BYTES, BLOCK_TERMS = 4_000_000, 1 << 13

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: An odd number and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each text's distinct word shingles, in this order; shorter texts are one shingle."""
    data = np.frombuffer(b" ".join(t.lower() for t in texts) + b" ", np.uint8)
    gap = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[True, gap]))
    first, end = edges[::2], edges[1::2]
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)))]
    words = _mixed((sums[end] - sums[first]) * _powers(_INVERSE, len(data))[first])
    text = np.searchsorted(np.cumsum([0, *(len(t) + 1 for t in texts)]), first, side="right") - 1
    held = np.bincount(text, minlength=len(texts))
    owners, hashes = [], []
    for size in range(1, SHINGLE_WORDS + 1):
        last = len(words) - size + 1
        if last <= 0:
            break
        inside = text[:last] == text[size - 1 :]
        at = np.flatnonzero(inside & (held[text[:last]] == size if size < SHINGLE_WORDS else True))
        shingle = np.full(len(at), size, np.uint64)
        for i in range(size):
            shingle = shingle * np.uint64(_BASE) + words[at + i]
        owners.append(text[at])
        hashes.append(_mixed(shingle))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner, term = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(term)
    # Small numbers are sorted faster.
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    owner, term = owner[order], term[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])])
    return owner[new], term[new], np.diff(np.r_[new, len(order)])


def _offers(term: np.ndarray, sample: int, out: np.ndarray) -> None:
    """What terms held once offer to a sample: a uniform value in the upper half of the bits, a name in the lower."""
    np.multiply(term, np.uint64((2 * sample + 1) * _BASE % 2**64), out=out)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)


def _weighted(offers: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The same for terms held ``count`` times.

    Four exponential numbers give a term's draws: the first two add up to one
    gamma number (``scale``), and the logarithm of the first's share in it and
    the fourth to another (``step``), in which the fourth's share is uniform.
    Steps of that size cut the logarithm of the weight. At a count of 1 the
    value left is the first number, so such terms need no other.
    """
    more = _mixed(offers)
    chance = lambda bits: ((bits & np.uint64(0xFFFFFFFF)) + 0.5) * 2.0**-32
    first = -np.log1p(-chance(offers >> np.uint64(32)))
    scale = first - np.log(chance(more))
    late = -np.log(chance(more >> np.uint64(32)))
    step = np.log(scale / first) + late
    level = np.floor((np.log(count) + late) / step)
    value = -np.expm1(-scale * np.exp(late - step * (level + 1)))
    name = _mixed(offers + level.astype(np.uint64) * np.uint64(_BASE))
    name = np.where(level == 0, offers, name) & np.uint64(0xFFFFFFFF)
    return (value * 2.0**32).astype(np.uint64) << np.uint64(32) | name


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of samples per text; the share of equal samples estimates the generalised Jaccard likeness.

    For each sample, every term draws two gamma numbers and a uniform one from
    its hash. They cut its weight into steps and give the step a value; each
    text keeps the step of the smallest value, so texts keep the same one as
    often as their weights overlap. Texts without words share one fingerprint.
    """
    owner, term, count = weighted_terms(texts)
    least = np.full((len(texts), SAMPLES), 0xFFFF, ">u2")
    if not len(owner):
        return least
    starts = np.flatnonzero(np.r_[True, np.diff(owner) != 0])
    often = np.flatnonzero(count > 1)
    offers = np.empty(len(term), np.uint64)
    for sample in range(SAMPLES):
        for i in range(0, len(term), BLOCK_TERMS):
            _offers(term[i : i + BLOCK_TERMS], sample, offers[i : i + BLOCK_TERMS])
        offers[often] = _weighted(offers[often], count[often])
        least[owner[starts], sample] = np.minimum.reduceat(offers, starts) & np.uint64(0xFFFF)
    return least


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each whole text, and of one whose second half comes from the next document.

    The next document has the next larger ``doc_id``; after the last comes the
    first. Half of a text are its code points divided by two, rounded down.
    Null texts count as empty, null ids come first, rows that share an id
    follow each other in the order of their texts' hashes, and a single row is
    its own next document. Likeness to the edited and the next text is the
    share of equal samples.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    heads = rows.agg(F.percentile_approx("place", shares, F.lit(20 * parts)).alias("h"), F.min("place").alias("low")).first()
    heads = sorted({heads["low"], *(heads["h"] or [])} - {None})
    # Each range of ids also gets the first row of the next one, so that no text is moved twice.
    ids = F.array(*[F.lit(h).cast("long") for h in heads])
    own = F.size(F.filter(ids, lambda h: h <= F.col("place"))) - 1
    entry = lambda part, tail: F.struct(part.cast("int").alias("part"), F.lit(tail).alias("tail"))
    lent = F.array(entry(own, False), entry(F.pmod(own - 1, F.lit(max(1, len(heads)))), True))
    places = F.explode(F.when(F.array_contains(ids, F.col("place")), lent).otherwise(F.array(entry(own, False))))
    dealt = rows.withColumn("to", places).select("to.part", "to.tail", "place", "doc_id", "text")
    ordered = dealt.repartitionById(max(1, len(heads)), F.col("part")).sortWithinPartitions("part", "tail", "place", F.xxhash64("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def table(held: list[tuple]) -> pa.RecordBatch:
        """All held rows but the last, which may need the row after it."""
        own = [i for i, (_, tail, _, _) in enumerate(held[:-1]) if not tail]
        edited = []
        for i in own:
            text, other = held[i][3], held[i + 1][3]
            half = len(text) // 2
            edited.append((text[: len(text) - half] + other[:half]).encode())
        prints, changed = signatures([t.encode() for *_, t in held]), signatures(edited)
        at = np.array(own, np.int64)
        columns = [
            pa.array([held[i][2] for i in own], pa.int64()), pa.array([len(held[i][3]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
            pa.array([prints[i].tobytes().hex() for i in own], pa.string()), pa.array([p.tobytes().hex() for p in changed], pa.string()),
            pa.array((prints[at] == changed).mean(axis=1)), pa.array((prints[at] == prints[at + 1]).mean(axis=1)),
        ]
        return pa.record_batch(columns, names=names)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part, tail, doc_id, text in zip(*(batch.column(c) for c in ("part", "tail", "doc_id", "text"))):
                held.append((part.as_py(), tail.as_py(), doc_id.as_py(), text.as_py()))
                size += len(held[-1][3])
                if size >= BLOCK_BYTES and len(held) > 1:
                    yield table(held)
                    held, size = held[-1:], len(held[-1][3])
        if len(held) > 1:
            yield table(held)

    return ordered.mapInArrow(sample, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of a folder's documents and of their edited texts."""
    return fingerprint_edits(documents(spark, folder))
